-- Counts per sex and equal-width BMI and charges bins.
WITH r AS (SELECT * FROM policies WHERE bmi IS NOT NULL AND charges IS NOT NULL AND sex IS NOT NULL),
     m AS (SELECT min(bmi) AS blo, max(bmi) AS bhi, min(charges) AS clo, max(charges) AS chi FROM r)
SELECT sex,
  CASE WHEN bhi = blo THEN 1 ELSE least(CAST(floor((bmi - blo) / ((bhi - blo) / 10.0)) AS INTEGER) + 1, 10) END AS bmi_bin,
  CASE WHEN chi = clo THEN 1 ELSE least(CAST(floor((charges - clo) / ((chi - clo) / 10.0)) AS INTEGER) + 1, 10) END AS charges_bin,
  count(*) AS n_rows
FROM r, m GROUP BY 1, 2, 3
