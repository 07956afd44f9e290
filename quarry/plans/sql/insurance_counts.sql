-- Rows per (column, value, sex) for sex, smoker and region.
SELECT column_name, value, sex, count(*) AS n_rows FROM (
  SELECT 'sex' AS column_name, sex AS value, sex FROM policies
  UNION ALL SELECT 'smoker', smoker, sex FROM policies
  UNION ALL SELECT 'region', region, sex FROM policies)
WHERE value IS NOT NULL AND sex IS NOT NULL GROUP BY 1, 2, 3
