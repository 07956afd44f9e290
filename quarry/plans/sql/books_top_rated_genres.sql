-- Mean price and reviews per genre among rows rated 4.9 or more.
SELECT genre, count(*) AS n_rows, avg(price) AS avg_price, avg(reviews) AS avg_reviews
FROM books WHERE user_rating >= 4.9 AND genre IS NOT NULL GROUP BY 1
