-- Mean charges with a normal 95% interval per smoker status and age.
SELECT smoker, age, count(*) AS n, avg(charges) AS mean_charges,
       CASE WHEN count(*) > 1 THEN avg(charges) - 1.96 * stddev_samp(charges) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(charges) + 1.96 * stddev_samp(charges) / sqrt(count(*)) END AS ci_high
FROM policies WHERE age IS NOT NULL AND smoker IS NOT NULL AND charges IS NOT NULL GROUP BY 1, 2
