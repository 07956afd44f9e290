-- Least- and most-reviewed rows, earliest row winning ties.
SELECT * FROM (SELECT 'least' AS extreme, row_id, name, reviews FROM books WHERE reviews IS NOT NULL ORDER BY reviews, row_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'most' AS extreme, row_id, name, reviews FROM books WHERE reviews IS NOT NULL ORDER BY reviews DESC, row_id LIMIT 1)
