-- Sales per customer and share of all sales.
WITH g AS (SELECT customer_name, coalesce(sum(sales), 0.0) AS total_sales FROM store_orders WHERE customer_name IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(total_sales) AS grand FROM g)
SELECT customer_name, total_sales, CASE WHEN grand <> 0 THEN round(100.0 * total_sales / grand, 1) END AS pct FROM g, t
