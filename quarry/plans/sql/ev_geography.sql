-- Registrations by county, backfilled city and state.
WITH f AS (SELECT county, state,
  last_value(city IGNORE NULLS) OVER (ORDER BY row_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city FROM ev_registrations)
SELECT 'county' AS column_name, county AS value, count(*) AS n_rows FROM f WHERE county IS NOT NULL GROUP BY 2
UNION ALL SELECT 'city', city, count(*) FROM f WHERE city IS NOT NULL GROUP BY 2
UNION ALL SELECT 'state', state, count(*) FROM f WHERE state IS NOT NULL GROUP BY 2
