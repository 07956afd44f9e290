-- Z-scores of the thirteen features with the population deviation (zero becomes one).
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
