-- Rows per right-closed age band and target.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL)
SELECT CASE WHEN age IS NULL OR age <= 0 OR age > 100 THEN NULL WHEN age <= 25 THEN 'teen' WHEN age <= 35 THEN 'young'
            WHEN age <= 45 THEN 'adult' WHEN age <= 50 THEN 'mid-adult' WHEN age <= 60 THEN 'old' ELSE 'senior-adult' END AS age_band,
       target, count(*) AS n_rows
FROM d GROUP BY 1, 2
