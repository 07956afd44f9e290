-- Genres numbered from 0 in alphabetical order; rows without a genre keep null.
SELECT row_id, genre, CAST(code AS INTEGER) AS genre_code
FROM books LEFT JOIN (SELECT genre, row_number() OVER (ORDER BY genre) - 1 AS code FROM books WHERE genre IS NOT NULL GROUP BY genre) USING (genre)
