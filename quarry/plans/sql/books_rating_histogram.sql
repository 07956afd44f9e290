-- Five equal-width rating bins, empty bins included.
WITH v AS (SELECT user_rating AS x FROM books WHERE user_rating IS NOT NULL),
     m AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
     c AS (SELECT least(CAST(floor((v.x - m.lo) / ((m.hi - m.lo) / 5.0)) AS INTEGER) + 1, 5) AS bin, count(*) AS n FROM v, m GROUP BY 1),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 6))
SELECT b.bin, m.lo + (b.bin - 1) * (m.hi - m.lo) / 5.0 AS bin_low, m.lo + b.bin * (m.hi - m.lo) / 5.0 AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM b CROSS JOIN m LEFT JOIN c ON b.bin = c.bin WHERE m.lo IS NOT NULL
