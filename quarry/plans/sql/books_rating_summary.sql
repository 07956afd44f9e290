-- Overall count, mean, minimum and maximum rating.
SELECT count(user_rating) AS n_rated, avg(user_rating) AS avg_rating, min(user_rating) AS min_rating, max(user_rating) AS max_rating FROM books
