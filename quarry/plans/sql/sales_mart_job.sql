-- Every current sale beside its product, customer and city, where they exist.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT s.sale_id, s.sale_date, CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month, s.product_id, p.product_name, p.price,
  s.customer_id, c.customer_name, c.city_id, ci.city_name, s.total, s.rating
FROM cur s LEFT JOIN products p ON s.product_id = p.product_id LEFT JOIN shoppers c ON s.customer_id = c.customer_id
  LEFT JOIN cities ci ON c.city_id = ci.city_id
