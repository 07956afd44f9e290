-- Pearson r for three pairs over rows where both are present.
WITH p AS (
  SELECT 'reviews' AS x_column, 'user_rating' AS y_column, CAST(reviews AS DOUBLE) AS x, user_rating AS y FROM books
  UNION ALL SELECT 'price', 'user_rating', CAST(price AS DOUBLE), user_rating FROM books
  UNION ALL SELECT 'reviews', 'year', CAST(reviews AS DOUBLE), CAST(year AS DOUBLE) FROM books)
SELECT x_column, y_column, CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p GROUP BY x_column, y_column
