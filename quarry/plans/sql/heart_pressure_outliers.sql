-- Rows with a pressure, flagged outside the pressure fences.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
q AS (SELECT quantile_cont(CAST(trestbps AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(trestbps AS DOUBLE), 0.75) AS q3 FROM d)
SELECT row_id, trestbps, (trestbps < q1 - 1.5 * (q3 - q1) OR trestbps > q3 + 1.5 * (q3 - q1)) AS is_outlier FROM d, q WHERE trestbps IS NOT NULL
