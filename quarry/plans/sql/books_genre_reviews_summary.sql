-- Summary of reviews per genre.
SELECT genre, count(reviews) AS n, avg(reviews) AS mean, CASE WHEN count(reviews) > 1 THEN stddev_samp(reviews) END AS std,
       CAST(min(reviews) AS DOUBLE) AS min, quantile_cont(CAST(reviews AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(reviews AS DOUBLE), 0.5) AS median, quantile_cont(CAST(reviews AS DOUBLE), 0.75) AS q3,
       CAST(max(reviews) AS DOUBLE) AS max
FROM books WHERE genre IS NOT NULL AND reviews IS NOT NULL GROUP BY genre
