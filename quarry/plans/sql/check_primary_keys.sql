-- Key values held by several rows, and the null keys, per table with a declared key.
SELECT 'cities' AS table_name, CAST(city_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM cities GROUP BY city_id HAVING count(*) > 1 OR city_id IS NULL
UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), count(*) FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'shoppers', CAST(customer_id AS VARCHAR), count(*) FROM shoppers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'purchases', CAST(sale_id AS VARCHAR), count(*) FROM purchases GROUP BY sale_id HAVING count(*) > 1 OR sale_id IS NULL
UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), count(*) FROM employees GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
