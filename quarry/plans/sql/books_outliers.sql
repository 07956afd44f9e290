-- (row, measure) pairs strictly outside the measure's IQR fences.
WITH l AS (
  SELECT row_id, 'price' AS measure, CAST(price AS DOUBLE) AS value FROM books
  UNION ALL SELECT row_id, 'user_rating', user_rating FROM books
  UNION ALL SELECT row_id, 'reviews', CAST(reviews AS DOUBLE) FROM books),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l WHERE value IS NOT NULL GROUP BY measure),
f AS (SELECT measure, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT l.row_id, l.measure, l.value, f.lower_fence, f.upper_fence FROM l JOIN f USING (measure)
WHERE l.value < f.lower_fence OR l.value > f.upper_fence
