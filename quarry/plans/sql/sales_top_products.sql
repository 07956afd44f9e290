-- Products with dense rank 1..3 by number of current sales within each city name.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
), c AS (
  SELECT ci.city_name, p.product_name, count(*) AS n_sales
  FROM cur s JOIN products p ON s.product_id = p.product_id
  JOIN shoppers sh ON s.customer_id = sh.customer_id JOIN cities ci ON sh.city_id = ci.city_id
  GROUP BY ci.city_name, p.product_name)
SELECT city_name, product_name, CAST(n_sales AS BIGINT) AS n_sales, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT *, dense_rank() OVER (PARTITION BY city_name ORDER BY n_sales DESC) AS ranking FROM c)
WHERE ranking <= 3
