-- Per genre: rows, mean price, mean and highest rating, mean reviews.
SELECT genre, count(*) AS n_rows, avg(price) AS avg_price, avg(user_rating) AS avg_rating, max(user_rating) AS max_rating, avg(reviews) AS avg_reviews
FROM books WHERE genre IS NOT NULL GROUP BY genre
