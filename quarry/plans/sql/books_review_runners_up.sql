-- The ten rows after the ten most reviewed ones.
SELECT CAST(row_number() OVER (ORDER BY reviews DESC NULLS LAST, row_id) AS INTEGER) AS position,
       row_id, name, user_rating, reviews
FROM books ORDER BY position LIMIT 10 OFFSET 10
