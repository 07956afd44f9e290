-- Total profit per category with a gain/loss label.
SELECT category, coalesce(sum(profit), 0.0) AS total_profit, CASE WHEN coalesce(sum(profit), 0.0) > 0 THEN 'gain' ELSE 'loss' END AS result
FROM store_orders WHERE category IS NOT NULL GROUP BY 1
