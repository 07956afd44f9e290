-- For each month, the current sales of the rows loaded before the month's end, and of all rows.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month_start FROM purchases WHERE sale_date IS NOT NULL),
views AS (
  SELECT m.month_start, v.state, p.*,
    row_number() OVER (PARTITION BY m.month_start, v.state, p.sale_id ORDER BY p.loaded_at DESC NULLS LAST,
      p.total DESC NULLS LAST, p.rating DESC NULLS LAST, p.sale_date DESC NULLS LAST,
      p.product_id DESC NULLS LAST, p.customer_id DESC NULLS LAST) AS rn
  FROM months m CROSS JOIN (VALUES ('closed'), ('present')) v(state) CROSS JOIN purchases p
  WHERE v.state = 'present' OR p.loaded_at < m.month_start + INTERVAL 1 MONTH),
sales AS (
  SELECT v.month_start, v.state, v.total, ci.city_name
  FROM views v JOIN shoppers c ON v.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
  WHERE v.rn = 1 AND date_trunc('month', v.sale_date) = v.month_start),
sums AS (
  SELECT city_name, month_start,
    CAST(coalesce(sum(total) FILTER (WHERE state = 'closed'), 0) AS BIGINT) AS closed_revenue,
    CAST(coalesce(sum(total) FILTER (WHERE state = 'present'), 0) AS BIGINT) AS present_revenue,
    count(*) FILTER (WHERE state = 'closed') AS closed_sales, count(*) FILTER (WHERE state = 'present') AS present_sales
  FROM sales GROUP BY 1, 2)
SELECT city_name, month_start, closed_revenue, present_revenue, present_revenue - closed_revenue AS revenue_change, closed_sales, present_sales
FROM sums
