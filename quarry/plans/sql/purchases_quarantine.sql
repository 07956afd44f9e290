-- Current sales failing a reference check, with the first failing check.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT * FROM (
  SELECT s.sale_id, s.product_id, s.customer_id,
    CASE WHEN s.product_id IS NULL THEN 'null_product'
         WHEN s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
         WHEN s.customer_id IS NULL THEN 'null_customer'
         WHEN s.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
    END AS reason
  FROM cur s) WHERE reason IS NOT NULL
