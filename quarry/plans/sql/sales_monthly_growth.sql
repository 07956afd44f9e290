-- Monthly revenue per city name, previous observed month and exact rounded growth percent.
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
