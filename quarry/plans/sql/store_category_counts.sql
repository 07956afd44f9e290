-- Order lines per category.
SELECT category, count(*) AS n_rows FROM store_orders WHERE category IS NOT NULL GROUP BY 1
