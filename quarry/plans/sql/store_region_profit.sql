-- Profit per region.
SELECT region, coalesce(sum(profit), 0.0) AS total_profit FROM store_orders WHERE region IS NOT NULL GROUP BY 1
