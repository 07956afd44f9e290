-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'books_rating_summary' AS report_name, CAST((SELECT count(*) FROM (
SELECT count(user_rating) AS n_rated, avg(user_rating) AS avg_rating, min(user_rating) AS min_rating, max(user_rating) AS max_rating FROM books
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_rating_extremes' AS report_name, CAST((SELECT count(*) FROM (
SELECT row_id, 'highest' AS extreme, name, author, user_rating FROM books WHERE user_rating = (SELECT max(user_rating) FROM books)
UNION ALL
SELECT row_id, 'lowest' AS extreme, name, author, user_rating FROM books WHERE user_rating = (SELECT min(user_rating) FROM books)
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_correlations' AS report_name, CAST((SELECT count(*) FROM (
WITH p AS (
  SELECT 'reviews' AS x_column, 'user_rating' AS y_column, CAST(reviews AS DOUBLE) AS x, user_rating AS y FROM books
  UNION ALL SELECT 'price', 'user_rating', CAST(price AS DOUBLE), user_rating FROM books
  UNION ALL SELECT 'reviews', 'year', CAST(reviews AS DOUBLE), CAST(year AS DOUBLE) FROM books)
SELECT x_column, y_column, CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p GROUP BY x_column, y_column
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_genre_stats' AS report_name, CAST((SELECT count(*) FROM (
SELECT genre, count(*) AS n_rows, avg(price) AS avg_price, avg(user_rating) AS avg_rating, max(user_rating) AS max_rating, avg(reviews) AS avg_reviews
FROM books WHERE genre IS NOT NULL GROUP BY genre
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_priciest_year' AS report_name, CAST((SELECT count(*) FROM (
SELECT year, avg(price) AS avg_price FROM books WHERE year IS NOT NULL GROUP BY year HAVING avg(price) IS NOT NULL ORDER BY avg_price DESC, year LIMIT 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_most_expensive' AS report_name, CAST((SELECT count(*) FROM (
SELECT name, user_rating, reviews, max(price) AS max_price FROM books
WHERE name IS NOT NULL AND user_rating IS NOT NULL AND reviews IS NOT NULL
GROUP BY 1, 2, 3 HAVING max(price) IS NOT NULL ORDER BY max_price DESC, name, user_rating, reviews LIMIT 10
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_top_authors' AS report_name, CAST((SELECT count(*) FROM (
SELECT author, name, count(*) AS n_rows FROM books WHERE author IS NOT NULL AND name IS NOT NULL
GROUP BY 1, 2 ORDER BY n_rows DESC, author, name LIMIT 5
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_best_author' AS report_name, CAST((SELECT count(*) FROM (
SELECT author, avg(user_rating) AS avg_rating FROM books WHERE author IS NOT NULL GROUP BY 1
HAVING avg(user_rating) IS NOT NULL ORDER BY avg_rating DESC, author LIMIT 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_rating_histogram' AS report_name, CAST((SELECT count(*) FROM (
WITH v AS (SELECT user_rating AS x FROM books WHERE user_rating IS NOT NULL),
     m AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
     c AS (SELECT least(CAST(floor((v.x - m.lo) / ((m.hi - m.lo) / 5.0)) AS INTEGER) + 1, 5) AS bin, count(*) AS n FROM v, m GROUP BY 1),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 6))
SELECT b.bin, m.lo + (b.bin - 1) * (m.hi - m.lo) / 5.0 AS bin_low, m.lo + b.bin * (m.hi - m.lo) / 5.0 AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM b CROSS JOIN m LEFT JOIN c ON b.bin = c.bin WHERE m.lo IS NOT NULL
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_yearly_stats' AS report_name, CAST((SELECT count(*) FROM (
SELECT year, count(*) AS n_rows, avg(user_rating) AS avg_rating FROM books WHERE year IS NOT NULL GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_year_genre_stats' AS report_name, CAST((SELECT count(*) FROM (
SELECT year, genre, count(*) AS n_rows, avg(user_rating) AS avg_rating, avg(reviews) AS avg_reviews
FROM books WHERE year IS NOT NULL AND genre IS NOT NULL GROUP BY 1, 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_genre_share' AS report_name, CAST((SELECT count(*) FROM (
WITH g AS (SELECT genre, count(*) AS n FROM books WHERE genre IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(n) AS total FROM g)
SELECT genre, n AS n_rows, CAST((CAST(n AS HUGEINT) * 100 * 20 + total) // (2 * total) AS DOUBLE) / 10 AS pct FROM g, t
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_genre_reviews_summary' AS report_name, CAST((SELECT count(*) FROM (
SELECT genre, count(reviews) AS n, avg(reviews) AS mean, CASE WHEN count(reviews) > 1 THEN stddev_samp(reviews) END AS std,
       CAST(min(reviews) AS DOUBLE) AS min, quantile_cont(CAST(reviews AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(reviews AS DOUBLE), 0.5) AS median, quantile_cont(CAST(reviews AS DOUBLE), 0.75) AS q3,
       CAST(max(reviews) AS DOUBLE) AS max
FROM books WHERE genre IS NOT NULL AND reviews IS NOT NULL GROUP BY genre
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_review_extremes' AS report_name, CAST((SELECT count(*) FROM (
SELECT * FROM (SELECT 'least' AS extreme, row_id, name, reviews FROM books WHERE reviews IS NOT NULL ORDER BY reviews, row_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'most' AS extreme, row_id, name, reviews FROM books WHERE reviews IS NOT NULL ORDER BY reviews DESC, row_id LIMIT 1)
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_top_rated_genres' AS report_name, CAST((SELECT count(*) FROM (
SELECT genre, count(*) AS n_rows, avg(price) AS avg_price, avg(reviews) AS avg_reviews
FROM books WHERE user_rating >= 4.9 AND genre IS NOT NULL GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_top_overall' AS report_name, CAST((SELECT count(*) FROM (
SELECT CAST(row_number() OVER (ORDER BY user_rating DESC NULLS LAST, reviews DESC NULLS LAST, price DESC NULLS LAST, row_id) AS INTEGER) AS position,
       row_id, name, user_rating, reviews, price
FROM books ORDER BY position LIMIT 10
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_consistent_top' AS report_name, CAST((SELECT count(*) FROM (
SELECT name FROM (SELECT name FROM books WHERE user_rating IS NOT NULL ORDER BY user_rating DESC, row_id LIMIT 10) WHERE name IS NOT NULL
INTERSECT
SELECT name FROM (SELECT name FROM books WHERE reviews IS NOT NULL ORDER BY reviews DESC, row_id LIMIT 10) WHERE name IS NOT NULL
INTERSECT
SELECT name FROM (SELECT name FROM books WHERE price IS NOT NULL ORDER BY price DESC, row_id LIMIT 10) WHERE name IS NOT NULL
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_genre_top' AS report_name, CAST((SELECT count(*) FROM (
SELECT genre, CAST(r AS INTEGER) AS rank_in_genre, row_id, name, user_rating, price FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY user_rating DESC NULLS LAST, price DESC NULLS LAST, row_id) AS r
  FROM books WHERE genre IN ('Fiction', 'Non Fiction')) WHERE r <= 5
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_box_stats' AS report_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_outliers' AS report_name, CAST((SELECT count(*) FROM (
WITH l AS (
  SELECT row_id, 'price' AS measure, CAST(price AS DOUBLE) AS value FROM books
  UNION ALL SELECT row_id, 'user_rating', user_rating FROM books
  UNION ALL SELECT row_id, 'reviews', CAST(reviews AS DOUBLE) FROM books),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l WHERE value IS NOT NULL GROUP BY measure),
f AS (SELECT measure, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT l.row_id, l.measure, l.value, f.lower_fence, f.upper_fence FROM l JOIN f USING (measure)
WHERE l.value < f.lower_fence OR l.value > f.upper_fence
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'books_outlier_comparison' AS report_name, CAST((SELECT count(*) FROM (
WITH l AS (
  SELECT 'price' AS measure, CAST(price AS DOUBLE) AS value FROM books
  UNION ALL SELECT 'user_rating', user_rating FROM books
  UNION ALL SELECT 'reviews', CAST(reviews AS DOUBLE) FROM books),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l WHERE value IS NOT NULL GROUP BY measure),
s AS (SELECT l.measure, CASE WHEN l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'outlier' ELSE 'inlier' END AS side, l.value
      FROM l JOIN q USING (measure) WHERE l.value IS NOT NULL)
SELECT measure, side, count(*) AS n, avg(value) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS std, min(value) AS min, max(value) AS max
FROM s GROUP BY 1, 2
)) AS BIGINT) AS n_rows
