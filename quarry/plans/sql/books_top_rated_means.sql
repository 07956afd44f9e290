-- Mean price and reviews of the ten best-rated rows.
WITH t AS (SELECT price, reviews FROM books ORDER BY user_rating DESC NULLS LAST, row_id LIMIT 10)
SELECT count(*) AS n_rows, avg(price) AS avg_price, avg(reviews) AS avg_reviews FROM t
