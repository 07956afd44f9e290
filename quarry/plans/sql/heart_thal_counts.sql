-- Rows per thalassemia code and target.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL)
SELECT thal, target, count(*) AS n_rows FROM d WHERE thal IS NOT NULL GROUP BY 1, 2
