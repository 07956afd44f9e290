-- Per city with sales under its name: revenue, rent, buyers, consumers and per-buyer figures.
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
