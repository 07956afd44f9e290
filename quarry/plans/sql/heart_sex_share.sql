-- Rows and unrounded percentage by sex.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL)
SELECT sex, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM d WHERE sex IS NOT NULL) AS pct FROM d WHERE sex IS NOT NULL GROUP BY 1
