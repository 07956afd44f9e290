-- Pearson r of age and of resting pressure with the target.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
p AS (SELECT 'age' AS x_column, 'target' AS y_column, CAST(age AS DOUBLE) AS x, CAST(target AS DOUBLE) AS y FROM d
      UNION ALL SELECT 'trestbps', 'target', CAST(trestbps AS DOUBLE), CAST(target AS DOUBLE) FROM d)
SELECT x_column, y_column, CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p GROUP BY 1, 2
