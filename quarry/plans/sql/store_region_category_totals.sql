-- Sales and profit per region and category.
SELECT region, category, coalesce(sum(sales), 0.0) AS total_sales, coalesce(sum(profit), 0.0) AS total_profit
FROM store_orders WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
