-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'upsert_purchases' AS report_name, CAST((SELECT count(*) FROM (
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT sale_id, sale_date, product_id, customer_id, total, rating, loaded_at FROM cur
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'purchases_quarantine' AS report_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'check_primary_keys' AS report_name, CAST((SELECT count(*) FROM (
SELECT 'cities' AS table_name, CAST(city_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM cities GROUP BY city_id HAVING count(*) > 1 OR city_id IS NULL
UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), count(*) FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'shoppers', CAST(customer_id AS VARCHAR), count(*) FROM shoppers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'purchases', CAST(sale_id AS VARCHAR), count(*) FROM purchases GROUP BY sale_id HAVING count(*) > 1 OR sale_id IS NULL
UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), count(*) FROM employees GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'check_foreign_keys' AS report_name, CAST((SELECT count(*) FROM (
SELECT 'purchases.product_id' AS reference, CAST(product_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM purchases
 WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'purchases.customer_id', CAST(customer_id AS VARCHAR), count(*) FROM purchases
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'shoppers.city_id', CAST(city_id AS VARCHAR), count(*) FROM shoppers
 WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL) GROUP BY city_id
UNION ALL SELECT 'employees.manager_id', CAST(manager_id AS VARCHAR), count(*) FROM employees
 WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY manager_id
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_consumer_estimate' AS report_name, CAST((SELECT count(*) FROM (
SELECT city_id, city_name,
       CAST((CAST(population AS HUGEINT) * 25 * 200 + 100000000) // 200000000 AS DOUBLE) / 100 AS consumers_millions,
       city_rank
FROM cities
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_quarter_revenue' AS report_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_product_orders' AS report_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_city_average' AS report_name, CAST((SELECT count(*) FROM (
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
), t AS (
  SELECT ci.city_name, sum(s.total) AS a, count(*) AS b, count(DISTINCT s.customer_id) AS n_customers
  FROM cur s JOIN shoppers c ON s.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
  GROUP BY ci.city_name)
SELECT city_name, CAST(a AS BIGINT) AS total_revenue, CAST(n_customers AS BIGINT) AS n_customers,
       CAST(sign(a) * sign(b) * ((abs(CAST(a AS HUGEINT)) * 200 + abs(CAST(b AS HUGEINT))) // (2 * abs(CAST(b AS HUGEINT)))) AS DOUBLE) / 100 AS avg_per_sale
FROM t
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_city_reach' AS report_name, CAST((SELECT count(*) FROM (
WITH n AS (
  SELECT ci.city_name, count(DISTINCT c.customer_id) AS n_customers
  FROM shoppers c JOIN cities ci ON c.city_id = ci.city_id GROUP BY ci.city_name)
SELECT ci.city_id, ci.city_name,
       CAST((CAST(ci.population AS HUGEINT) * 25 * 200 + 100000000) // 200000000 AS DOUBLE) / 100 AS consumers_millions,
       CAST(n.n_customers AS BIGINT) AS n_customers
FROM cities ci JOIN n ON ci.city_name = n.city_name
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_top_products' AS report_name, CAST((SELECT count(*) FROM (
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
), c AS (
  SELECT ci.city_name, p.product_name, count(*) AS n_sales
  FROM cur s JOIN products p ON s.product_id = p.product_id
  JOIN shoppers sh ON s.customer_id = sh.customer_id JOIN cities ci ON sh.city_id = ci.city_id
  GROUP BY ci.city_name, p.product_name)
SELECT city_name, product_name, CAST(n_sales AS BIGINT) AS n_sales, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT *, dense_rank() OVER (PARTITION BY city_name ORDER BY n_sales DESC) AS ranking FROM c)
WHERE ranking <= 3
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_range_buyers' AS report_name, CAST((SELECT count(*) FROM (
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT ci.city_name, CAST(count(DISTINCT s.customer_id) AS BIGINT) AS n_buyers
FROM cur s JOIN shoppers c ON s.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
WHERE s.product_id BETWEEN 1 AND 14
GROUP BY ci.city_name
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_monthly_growth' AS report_name, CAST((SELECT count(*) FROM (
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
), m AS (
  SELECT ci.city_name, CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
         sum(s.total) AS total_sales
  FROM cur s JOIN shoppers c ON s.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
  GROUP BY 1, 2, 3),
l AS (SELECT *, lag(total_sales) OVER (PARTITION BY city_name ORDER BY year, month) AS prev_sales FROM m)
SELECT city_name, year, month, CAST(total_sales AS BIGINT) AS total_sales, CAST(prev_sales AS BIGINT) AS prev_sales,
  CASE WHEN prev_sales <> 0 THEN
    CAST(sign(total_sales - prev_sales) * sign(prev_sales) *
      ((abs(CAST(total_sales - prev_sales AS HUGEINT)) * 100 * 200 + abs(CAST(prev_sales AS HUGEINT)))
        // (2 * abs(CAST(prev_sales AS HUGEINT)))) AS DOUBLE) / 100 END AS growth_pct
FROM l WHERE prev_sales IS NOT NULL
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'sales_market_potential' AS report_name, CAST((SELECT count(*) FROM (
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
), t AS (
  SELECT ci.city_name, sum(s.total) AS a, count(DISTINCT s.customer_id) AS b
  FROM cur s JOIN shoppers c ON s.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
  GROUP BY ci.city_name)
SELECT ci.city_id, ci.city_name, CAST(t.a AS BIGINT) AS total_revenue, ci.estimated_rent AS total_rent,
       CAST(t.b AS BIGINT) AS n_customers,
       CAST((CAST(ci.population AS HUGEINT) * 25 * 2000 + 100000000) // 200000000 AS DOUBLE) / 1000 AS consumers_millions,
       CAST(sign(a) * sign(b) * ((abs(CAST(a AS HUGEINT)) * 200 + abs(CAST(b AS HUGEINT))) // (2 * abs(CAST(b AS HUGEINT)))) AS DOUBLE) / 100 AS avg_sale_per_customer,
       CAST(round(CAST(ci.estimated_rent AS DECIMAL(28,10)) / t.b, 2) AS DOUBLE) AS avg_rent_per_customer
FROM cities ci JOIN t ON ci.city_name = t.city_name
)) AS BIGINT) AS n_rows
