-- Binned joint counts for every ordered pair of age, bmi, children and charges.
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
