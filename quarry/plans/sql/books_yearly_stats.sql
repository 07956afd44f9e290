-- Rows and mean rating per year.
SELECT year, count(*) AS n_rows, avg(user_rating) AS avg_rating FROM books WHERE year IS NOT NULL GROUP BY 1
