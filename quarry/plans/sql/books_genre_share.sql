-- Count and percentage (one decimal, half away from zero) per genre.
WITH g AS (SELECT genre, count(*) AS n FROM books WHERE genre IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(n) AS total FROM g)
SELECT genre, n AS n_rows, CAST((CAST(n AS HUGEINT) * 100 * 20 + total) // (2 * total) AS DOUBLE) / 10 AS pct FROM g, t
