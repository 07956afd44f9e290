-- Revenue per city name in Q4 2023 over the current sales.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT ci.city_name, CAST(sum(s.total) AS BIGINT) AS total_revenue
FROM cur s JOIN shoppers c ON s.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
WHERE s.sale_date >= DATE '2023-10-01' AND s.sale_date < DATE '2024-01-01'
GROUP BY ci.city_name
