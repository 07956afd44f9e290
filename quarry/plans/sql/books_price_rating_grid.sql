-- Counts per rating and equal-width price bin.
WITH r AS (SELECT * FROM books WHERE user_rating IS NOT NULL AND price IS NOT NULL),
     m AS (SELECT CAST(min(price) AS DOUBLE) AS lo, CAST(max(price) AS DOUBLE) AS hi FROM r),
     b AS (SELECT r.user_rating, CASE WHEN m.hi = m.lo THEN 1 ELSE least(CAST(floor((r.price - m.lo) / ((m.hi - m.lo) / 10.0)) AS INTEGER) + 1, 10) END AS price_bin, m.lo, m.hi
           FROM r, m)
SELECT user_rating, price_bin,
       CASE WHEN hi = lo THEN lo - 0.5 ELSE lo + (price_bin - 1) * ((hi - lo) / 10.0) END AS bin_low,
       CASE WHEN hi = lo THEN hi + 0.5 ELSE lo + price_bin * ((hi - lo) / 10.0) END AS bin_high,
       count(*) AS n_rows
FROM b GROUP BY user_rating, price_bin, lo, hi
