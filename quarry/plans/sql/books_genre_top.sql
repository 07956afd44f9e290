-- Five top rows of each genre by rating, then price.
SELECT genre, CAST(r AS INTEGER) AS rank_in_genre, row_id, name, user_rating, price FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY user_rating DESC NULLS LAST, price DESC NULLS LAST, row_id) AS r
  FROM books WHERE genre IN ('Fiction', 'Non Fiction')) WHERE r <= 5
