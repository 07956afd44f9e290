-- Five authors with the most distinct titles.
SELECT author, count(DISTINCT name) AS n_titles FROM books WHERE author IS NOT NULL AND name IS NOT NULL
GROUP BY 1 ORDER BY n_titles DESC, author LIMIT 5
