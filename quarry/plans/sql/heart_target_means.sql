-- Mean and normal 95% interval of five measures by target.
WITH d AS (SELECT min(row_id) AS row_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
           FROM patients GROUP BY ALL),
l AS (SELECT target, 'chol' AS measure, CAST(chol AS DOUBLE) AS v FROM d UNION ALL SELECT target, 'exang', exang FROM d
      UNION ALL SELECT target, 'thalach', thalach FROM d UNION ALL SELECT target, 'oldpeak', oldpeak FROM d UNION ALL SELECT target, 'slope', slope FROM d)
SELECT target, measure, count(*) AS n, avg(v) AS mean,
       CASE WHEN count(*) > 1 THEN avg(v) - 1.96 * stddev_samp(v) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(v) + 1.96 * stddev_samp(v) / sqrt(count(*)) END AS ci_high
FROM l WHERE target IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
