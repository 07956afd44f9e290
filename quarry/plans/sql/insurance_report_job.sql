-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'insurance_counts' AS report_name, CAST((SELECT count(*) FROM (
SELECT column_name, value, sex, count(*) AS n_rows FROM (
  SELECT 'sex' AS column_name, sex AS value, sex FROM policies
  UNION ALL SELECT 'smoker', smoker, sex FROM policies
  UNION ALL SELECT 'region', region, sex FROM policies)
WHERE value IS NOT NULL AND sex IS NOT NULL GROUP BY 1, 2, 3
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'insurance_charges_bmi_grid' AS report_name, CAST((SELECT count(*) FROM (
WITH r AS (SELECT * FROM policies WHERE bmi IS NOT NULL AND charges IS NOT NULL AND sex IS NOT NULL),
     m AS (SELECT min(bmi) AS blo, max(bmi) AS bhi, min(charges) AS clo, max(charges) AS chi FROM r)
SELECT sex,
  CASE WHEN bhi = blo THEN 1 ELSE least(CAST(floor((bmi - blo) / ((bhi - blo) / 10.0)) AS INTEGER) + 1, 10) END AS bmi_bin,
  CASE WHEN chi = clo THEN 1 ELSE least(CAST(floor((charges - clo) / ((chi - clo) / 10.0)) AS INTEGER) + 1, 10) END AS charges_bin,
  count(*) AS n_rows
FROM r, m GROUP BY 1, 2, 3
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'insurance_pairs' AS report_name, CAST((SELECT count(*) FROM (
WITH m AS (SELECT min(age) a0, max(age) a1, min(bmi) b0, max(bmi) b1, min(children) c0, max(children) c1, min(charges) d0, max(charges) d1 FROM policies),
b AS (SELECT
  CASE WHEN age IS NULL THEN NULL WHEN a1 = a0 THEN 1 ELSE least(CAST(floor((age - a0) / ((a1 - a0) / 10.0)) AS INTEGER) + 1, 10) END AS age,
  CASE WHEN bmi IS NULL THEN NULL WHEN b1 = b0 THEN 1 ELSE least(CAST(floor((bmi - b0) / ((b1 - b0) / 10.0)) AS INTEGER) + 1, 10) END AS bmi,
  CASE WHEN children IS NULL THEN NULL WHEN c1 = c0 THEN 1 ELSE least(CAST(floor((children - c0) / ((c1 - c0) / 10.0)) AS INTEGER) + 1, 10) END AS children,
  CASE WHEN charges IS NULL THEN NULL WHEN d1 = d0 THEN 1 ELSE least(CAST(floor((charges - d0) / ((d1 - d0) / 10.0)) AS INTEGER) + 1, 10) END AS charges
  FROM policies, m),
k AS (SELECT row_number() OVER () AS rid, * FROM b)
SELECT x.measure AS x_measure, y.measure AS y_measure, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n_rows
FROM (UNPIVOT k ON age, bmi, children, charges INTO NAME measure VALUE bin) x
JOIN (UNPIVOT k ON age, bmi, children, charges INTO NAME measure VALUE bin) y ON x.rid = y.rid
GROUP BY 1, 2, 3, 4
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'insurance_age_trend' AS report_name, CAST((SELECT count(*) FROM (
SELECT smoker, age, count(*) AS n, avg(charges) AS mean_charges,
       CASE WHEN count(*) > 1 THEN avg(charges) - 1.96 * stddev_samp(charges) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(charges) + 1.96 * stddev_samp(charges) / sqrt(count(*)) END AS ci_high
FROM policies WHERE age IS NOT NULL AND smoker IS NOT NULL AND charges IS NOT NULL GROUP BY 1, 2
)) AS BIGINT) AS n_rows
