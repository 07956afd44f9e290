-- Arrivals of each day; the revenue by a day's end is summed over the sales current at that moment.
WITH d AS (SELECT *, count(*) AS n FROM purchases GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS loaded_date FROM purchases),
f AS (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at) = 1 AS is_new,
    lead(loaded_at) OVER (PARTITION BY sale_id ORDER BY loaded_at, total NULLS FIRST) AS replaced_at FROM d),
moves AS (
  SELECT loaded_at::DATE AS loaded_date, total AS change FROM f WHERE total IS NOT NULL
  UNION ALL SELECT replaced_at::DATE, -total FROM f WHERE total IS NOT NULL AND replaced_at IS NOT NULL),
c AS (SELECT loaded_date, sum(change) AS change FROM moves GROUP BY 1),
a AS (SELECT loaded_at::DATE AS loaded_date, sum(n) AS n_rows, count(*) FILTER (WHERE is_new) AS n_new, count(*) FILTER (WHERE NOT is_new) AS n_corrections,
    sum(n - 1) AS n_copies, count(*) FILTER (WHERE date_trunc('month', sale_date) < date_trunc('month', loaded_at)) AS n_late FROM f GROUP BY 1)
SELECT loaded_date, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, coalesce(n_new, 0) AS n_new, coalesce(n_corrections, 0) AS n_corrections,
  CAST(coalesce(n_copies, 0) AS BIGINT) AS n_copies, coalesce(n_late, 0) AS n_late, CAST(coalesce(change, 0) AS BIGINT) AS revenue_change
FROM days LEFT JOIN a USING (loaded_date) LEFT JOIN c USING (loaded_date)
