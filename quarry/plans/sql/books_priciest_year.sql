-- Year with the highest mean price.
SELECT year, avg(price) AS avg_price FROM books WHERE year IS NOT NULL GROUP BY year HAVING avg(price) IS NOT NULL ORDER BY avg_price DESC, year LIMIT 1
