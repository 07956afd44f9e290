-- Estimated consumers beside distinct registered customers of the city's name.
WITH n AS (
  SELECT ci.city_name, count(DISTINCT c.customer_id) AS n_customers
  FROM shoppers c JOIN cities ci ON c.city_id = ci.city_id GROUP BY ci.city_name)
SELECT ci.city_id, ci.city_name,
       CAST((CAST(ci.population AS HUGEINT) * 25 * 200 + 100000000) // 200000000 AS DOUBLE) / 100 AS consumers_millions,
       CAST(n.n_customers AS BIGINT) AS n_customers
FROM cities ci JOIN n ON ci.city_name = n.city_name
