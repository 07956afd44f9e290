-- Pairs of products in the same order, beside the orders of each.
WITH h AS (SELECT DISTINCT order_id, product_name FROM store_orders WHERE product_name IS NOT NULL),
n AS (SELECT product_name, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS n_orders
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, x.n AS n_orders_a, y.n AS n_orders_b,
  n_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM h) / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN n x ON x.product_name = product_a JOIN n y ON y.product_name = product_b
