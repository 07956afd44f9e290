-- Summary of outlier values beside inlier values per measure.
WITH l AS (
  SELECT 'price' AS measure, CAST(price AS DOUBLE) AS value FROM books
  UNION ALL SELECT 'user_rating', user_rating FROM books
  UNION ALL SELECT 'reviews', CAST(reviews AS DOUBLE) FROM books),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l WHERE value IS NOT NULL GROUP BY measure),
s AS (SELECT l.measure, CASE WHEN l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'outlier' ELSE 'inlier' END AS side, l.value
      FROM l JOIN q USING (measure) WHERE l.value IS NOT NULL)
SELECT measure, side, count(*) AS n, avg(value) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS std, min(value) AS min, max(value) AS max
FROM s GROUP BY 1, 2
