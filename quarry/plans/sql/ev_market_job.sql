-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'ev_clean' AS report_name, CAST((SELECT count(*) FROM (
SELECT row_id, county,
  last_value(city IGNORE NULLS) OVER (ORDER BY row_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city,
  state,
  last_value(postal_code IGNORE NULLS) OVER (ORDER BY row_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS postal_code,
  model_year, make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, vehicle_location, electric_utility, census_tract
FROM ev_registrations
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'ev_geography' AS report_name, CAST((SELECT count(*) FROM (
WITH f AS (SELECT county, state,
  last_value(city IGNORE NULLS) OVER (ORDER BY row_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city FROM ev_registrations)
SELECT 'county' AS column_name, county AS value, count(*) AS n_rows FROM f WHERE county IS NOT NULL GROUP BY 2
UNION ALL SELECT 'city', city, count(*) FROM f WHERE city IS NOT NULL GROUP BY 2
UNION ALL SELECT 'state', state, count(*) FROM f WHERE state IS NOT NULL GROUP BY 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'ev_makes_models' AS report_name, CAST((SELECT count(*) FROM (
SELECT 'make' AS column_name, make AS value, count(*) AS n_rows FROM ev_registrations WHERE make IS NOT NULL GROUP BY 2
UNION ALL SELECT 'model', model, count(*) FROM ev_registrations WHERE model IS NOT NULL GROUP BY 2
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'ev_type_share' AS report_name, CAST((SELECT count(*) FROM (
WITH g AS (SELECT electric_vehicle_type, count(*) AS n FROM ev_registrations WHERE electric_vehicle_type IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(n) AS total FROM g)
SELECT electric_vehicle_type, n AS n_rows, CAST((CAST(n AS HUGEINT) * 100 * 20 + total) // (2 * total) AS DOUBLE) / 10 AS pct FROM g, t
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'ev_range_price' AS report_name, CAST((SELECT count(*) FROM (
SELECT CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM (SELECT CAST(electric_range AS DOUBLE) AS x, CAST(base_msrp AS DOUBLE) AS y FROM ev_registrations)
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'ev_forecast' AS report_name, CAST((SELECT count(*) FROM (
SELECT CAST(2025 + i AS INTEGER) AS year, (SELECT count(*) FROM ev_registrations) * pow(1.05, i) AS projected FROM range(1, 6) t(i)
)) AS BIGINT) AS n_rows
