-- Five most-reviewed rows of each genre.
SELECT genre, CAST(r AS INTEGER) AS rank_in_genre, row_id, name, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY reviews DESC NULLS LAST, row_id) AS r
  FROM books WHERE genre IN ('Fiction', 'Non Fiction')) WHERE r <= 5
