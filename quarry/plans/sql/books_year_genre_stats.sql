-- Rows, mean rating and mean reviews per year and genre.
SELECT year, genre, count(*) AS n_rows, avg(user_rating) AS avg_rating, avg(reviews) AS avg_reviews
FROM books WHERE year IS NOT NULL AND genre IS NOT NULL GROUP BY 1, 2
