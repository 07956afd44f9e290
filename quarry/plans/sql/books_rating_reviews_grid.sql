-- Counts per rating and equal-width reviews bin.
WITH r AS (SELECT * FROM books WHERE user_rating IS NOT NULL AND reviews IS NOT NULL),
     m AS (SELECT CAST(min(reviews) AS DOUBLE) AS lo, CAST(max(reviews) AS DOUBLE) AS hi FROM r),
     b AS (SELECT r.user_rating, CASE WHEN m.hi = m.lo THEN 1 ELSE least(CAST(floor((r.reviews - m.lo) / ((m.hi - m.lo) / 10.0)) AS INTEGER) + 1, 10) END AS reviews_bin, m.lo, m.hi
           FROM r, m)
SELECT user_rating, reviews_bin,
       CASE WHEN hi = lo THEN lo - 0.5 ELSE lo + (reviews_bin - 1) * ((hi - lo) / 10.0) END AS bin_low,
       CASE WHEN hi = lo THEN hi + 0.5 ELSE lo + reviews_bin * ((hi - lo) / 10.0) END AS bin_high,
       count(*) AS n_rows
FROM b GROUP BY user_rating, reviews_bin, lo, hi
