-- Row count and nulls per column of the order lines.
SELECT column_name, (SELECT count(*) FROM store_orders) AS n_rows, n_nulls FROM (
  SELECT 'row_id' AS column_name, count(*) FILTER (WHERE row_id IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'ship_date' AS column_name, count(*) FILTER (WHERE ship_date IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'sales' AS column_name, count(*) FILTER (WHERE sales IS NULL OR isnan(sales)) AS n_nulls FROM store_orders
  UNION ALL SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS n_nulls FROM store_orders
  UNION ALL SELECT 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL OR isnan(discount)) AS n_nulls FROM store_orders
  UNION ALL SELECT 'profit' AS column_name, count(*) FILTER (WHERE profit IS NULL OR isnan(profit)) AS n_nulls FROM store_orders)
