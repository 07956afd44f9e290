-- Non-null child values without a parent row, per declared reference.
SELECT 'purchases.product_id' AS reference, CAST(product_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM purchases
 WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'purchases.customer_id', CAST(customer_id AS VARCHAR), count(*) FROM purchases
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'shoppers.city_id', CAST(city_id AS VARCHAR), count(*) FROM shoppers
 WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL) GROUP BY city_id
UNION ALL SELECT 'employees.manager_id', CAST(manager_id AS VARCHAR), count(*) FROM employees
 WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY manager_id
