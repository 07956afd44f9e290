-- Row count and nulls per column of the policies.
SELECT column_name, (SELECT count(*) FROM policies) AS n_rows, n_nulls FROM (
  SELECT 'row_id' AS column_name, count(*) FILTER (WHERE row_id IS NULL) AS n_nulls FROM policies
  UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL) FROM policies
  UNION ALL SELECT 'sex', count(*) FILTER (WHERE sex IS NULL) FROM policies
  UNION ALL SELECT 'bmi', count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) FROM policies
  UNION ALL SELECT 'children', count(*) FILTER (WHERE children IS NULL) FROM policies
  UNION ALL SELECT 'smoker', count(*) FILTER (WHERE smoker IS NULL) FROM policies
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM policies
  UNION ALL SELECT 'charges', count(*) FILTER (WHERE charges IS NULL OR isnan(charges)) FROM policies)
