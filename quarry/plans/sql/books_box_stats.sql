-- Quartiles, fences, whiskers and outlier counts of price, rating and reviews.
WITH l AS (
  SELECT 'price' AS measure, CAST(price AS DOUBLE) AS v FROM books
  UNION ALL SELECT 'user_rating', user_rating FROM books
  UNION ALL SELECT 'reviews', CAST(reviews AS DOUBLE) FROM books),
q AS (SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM l WHERE v IS NOT NULL GROUP BY measure),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.measure, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       min(l.v) FILTER (WHERE l.v BETWEEN f.lower_fence AND f.upper_fence) AS whisker_low,
       max(l.v) FILTER (WHERE l.v BETWEEN f.lower_fence AND f.upper_fence) AS whisker_high,
       count(*) FILTER (WHERE l.v < f.lower_fence OR l.v > f.upper_fence) AS n_outliers
FROM f JOIN l ON l.measure = f.measure AND l.v IS NOT NULL
GROUP BY ALL
