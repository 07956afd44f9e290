-- Current sales per product name, zero for unsold.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT p.product_name, CAST(count(s.sale_id) AS BIGINT) AS n_sales
FROM products p LEFT JOIN cur s ON s.product_id = p.product_id
GROUP BY p.product_name
