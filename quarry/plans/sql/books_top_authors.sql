-- Five most frequent (author, title) pairs.
SELECT author, name, count(*) AS n_rows FROM books WHERE author IS NOT NULL AND name IS NOT NULL
GROUP BY 1, 2 ORDER BY n_rows DESC, author, name LIMIT 5
