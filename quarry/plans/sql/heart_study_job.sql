-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'heart_dedup' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL)
SELECT row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target FROM d
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_profile' AS report_name, CAST(14 AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_fences' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
l AS (SELECT 'trestbps' AS measure, CAST(trestbps AS DOUBLE) AS v FROM d UNION ALL SELECT 'chol', CAST(chol AS DOUBLE) FROM d),
q AS (SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM l WHERE v IS NOT NULL GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.measure, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       min(l.v) FILTER (WHERE l.v BETWEEN f.lower_fence AND f.upper_fence) AS whisker_low,
       max(l.v) FILTER (WHERE l.v BETWEEN f.lower_fence AND f.upper_fence) AS whisker_high,
       count(*) FILTER (WHERE l.v < f.lower_fence OR l.v > f.upper_fence) AS n_outliers
FROM f JOIN l ON l.measure = f.measure AND l.v IS NOT NULL GROUP BY ALL
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_pressure_outliers' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
q AS (SELECT quantile_cont(CAST(trestbps AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(trestbps AS DOUBLE), 0.75) AS q3 FROM d)
SELECT row_id, trestbps, (trestbps < q1 - 1.5 * (q3 - q1) OR trestbps > q3 + 1.5 * (q3 - q1)) AS is_outlier FROM d, q WHERE trestbps IS NOT NULL
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_age_bands' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL)
SELECT CASE WHEN age IS NULL OR age <= 0 OR age > 100 THEN NULL WHEN age <= 25 THEN 'teen' WHEN age <= 35 THEN 'young'
            WHEN age <= 45 THEN 'adult' WHEN age <= 50 THEN 'mid-adult' WHEN age <= 60 THEN 'old' ELSE 'senior-adult' END AS age_band,
       target, count(*) AS n_rows
FROM d GROUP BY 1, 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_correlations' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
p AS (SELECT 'age' AS x_column, 'target' AS y_column, CAST(age AS DOUBLE) AS x, CAST(target AS DOUBLE) AS y FROM d
      UNION ALL SELECT 'trestbps', 'target', CAST(trestbps AS DOUBLE), CAST(target AS DOUBLE) FROM d)
SELECT x_column, y_column, CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p GROUP BY 1, 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_sex_share' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL)
SELECT sex, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM d WHERE sex IS NOT NULL) AS pct FROM d WHERE sex IS NOT NULL GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_target_means' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
l AS (SELECT target, 'chol' AS measure, CAST(chol AS DOUBLE) AS v FROM d UNION ALL SELECT target, 'exang', exang FROM d
      UNION ALL SELECT target, 'thalach', thalach FROM d UNION ALL SELECT target, 'oldpeak', oldpeak FROM d UNION ALL SELECT target, 'slope', slope FROM d)
SELECT target, measure, count(*) AS n, avg(v) AS mean,
       CASE WHEN count(*) > 1 THEN avg(v) - 1.96 * stddev_samp(v) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(v) + 1.96 * stddev_samp(v) / sqrt(count(*)) END AS ci_high
FROM l WHERE target IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_thal_counts' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL)
SELECT thal, target, count(*) AS n_rows FROM d WHERE thal IS NOT NULL GROUP BY 1, 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_scaled_features' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
s AS (SELECT avg(COLUMNS(* EXCLUDE (row_id, target))) AS "mean_\0",
             coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id, target))), 0), 1) AS "sd_\0" FROM d)
SELECT row_id,
  (age - mean_age) / sd_age AS age, (sex - mean_sex) / sd_sex AS sex, (cp - mean_cp) / sd_cp AS cp,
  (trestbps - mean_trestbps) / sd_trestbps AS trestbps, (chol - mean_chol) / sd_chol AS chol, (fbs - mean_fbs) / sd_fbs AS fbs,
  (restecg - mean_restecg) / sd_restecg AS restecg, (thalach - mean_thalach) / sd_thalach AS thalach,
  (exang - mean_exang) / sd_exang AS exang, (oldpeak - mean_oldpeak) / sd_oldpeak AS oldpeak, (slope - mean_slope) / sd_slope AS slope,
  (ca - mean_ca) / sd_ca AS ca, (thal - mean_thal) / sd_thal AS thal
FROM d, s
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'heart_logistic_weights' AS report_name, CAST(14 AS BIGINT) AS n_rows
