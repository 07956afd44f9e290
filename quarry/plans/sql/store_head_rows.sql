-- First five order lines in file order.
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, * FROM store_orders ORDER BY row_id LIMIT 5
