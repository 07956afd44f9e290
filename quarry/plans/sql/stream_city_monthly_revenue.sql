-- Revenue and sale counts per city and month over the current sales.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT ci.city_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month_start, CAST(sum(s.total) AS BIGINT) AS revenue, count(*) AS n_sales
FROM cur s JOIN shoppers c ON s.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
GROUP BY 1, 2
