-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'store_head_rows' AS report_name, CAST((SELECT count(*) FROM (
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, * FROM store_orders ORDER BY row_id LIMIT 5
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'store_category_counts' AS report_name, CAST((SELECT count(*) FROM (
SELECT category, count(*) AS n_rows FROM store_orders WHERE category IS NOT NULL GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'store_category_profit' AS report_name, CAST((SELECT count(*) FROM (
SELECT category, coalesce(sum(profit), 0.0) AS total_profit, CASE WHEN coalesce(sum(profit), 0.0) > 0 THEN 'gain' ELSE 'loss' END AS result
FROM store_orders WHERE category IS NOT NULL GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'store_customer_share' AS report_name, CAST((SELECT count(*) FROM (
WITH g AS (SELECT customer_name, coalesce(sum(sales), 0.0) AS total_sales FROM store_orders WHERE customer_name IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(total_sales) AS grand FROM g)
SELECT customer_name, total_sales, CASE WHEN grand <> 0 THEN round(100.0 * total_sales / grand, 1) END AS pct FROM g, t
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'store_sales_histogram' AS report_name, CAST((SELECT count(*) FROM (
WITH v AS (SELECT sales AS x FROM store_orders WHERE sales IS NOT NULL),
     m AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
     c AS (SELECT least(CAST(floor((v.x - m.lo) / ((m.hi - m.lo) / 10.0)) AS INTEGER) + 1, 10) AS bin, count(*) AS n FROM v, m GROUP BY 1),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT b.bin, m.lo + (b.bin - 1) * (m.hi - m.lo) / 10.0 AS bin_low, m.lo + b.bin * (m.hi - m.lo) / 10.0 AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM b CROSS JOIN m LEFT JOIN c ON b.bin = c.bin WHERE m.lo IS NOT NULL
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'store_region_category_totals' AS report_name, CAST((SELECT count(*) FROM (
SELECT region, category, coalesce(sum(sales), 0.0) AS total_sales, coalesce(sum(profit), 0.0) AS total_profit
FROM store_orders WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'store_region_profit' AS report_name, CAST((SELECT count(*) FROM (
SELECT region, coalesce(sum(profit), 0.0) AS total_profit FROM store_orders WHERE region IS NOT NULL GROUP BY 1
)) AS BIGINT) AS n_rows
