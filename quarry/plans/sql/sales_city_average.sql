-- Revenue, distinct buyers and exact rounded revenue per sale by city name.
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
