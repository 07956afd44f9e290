-- Ten best rows by rating, reviews, price.
SELECT CAST(row_number() OVER (ORDER BY user_rating DESC NULLS LAST, reviews DESC NULLS LAST, price DESC NULLS LAST, row_id) AS INTEGER) AS position,
       row_id, name, user_rating, reviews, price
FROM books ORDER BY position LIMIT 10
