-- Summary of the numeric registration columns (unchanged by cleaning).
SELECT 'model_year' AS column_name, count(model_year) AS n, avg(model_year) AS mean, CASE WHEN count(model_year) > 1 THEN stddev_samp(model_year) END AS std,
    CAST(min(model_year) AS DOUBLE) AS min, quantile_cont(CAST(model_year AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(model_year AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(model_year AS DOUBLE), 0.75) AS q3, CAST(max(model_year) AS DOUBLE) AS max FROM ev_registrations HAVING count(model_year) > 0
UNION ALL
SELECT 'electric_range' AS column_name, count(electric_range) AS n, avg(electric_range) AS mean, CASE WHEN count(electric_range) > 1 THEN stddev_samp(electric_range) END AS std,
    CAST(min(electric_range) AS DOUBLE) AS min, quantile_cont(CAST(electric_range AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(electric_range AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(electric_range AS DOUBLE), 0.75) AS q3, CAST(max(electric_range) AS DOUBLE) AS max FROM ev_registrations HAVING count(electric_range) > 0
UNION ALL
SELECT 'base_msrp' AS column_name, count(base_msrp) AS n, avg(base_msrp) AS mean, CASE WHEN count(base_msrp) > 1 THEN stddev_samp(base_msrp) END AS std,
    CAST(min(base_msrp) AS DOUBLE) AS min, quantile_cont(CAST(base_msrp AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(base_msrp AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(base_msrp AS DOUBLE), 0.75) AS q3, CAST(max(base_msrp) AS DOUBLE) AS max FROM ev_registrations HAVING count(base_msrp) > 0
UNION ALL
SELECT 'census_tract' AS column_name, count(census_tract) AS n, avg(census_tract) AS mean, CASE WHEN count(census_tract) > 1 THEN stddev_samp(census_tract) END AS std,
    CAST(min(census_tract) AS DOUBLE) AS min, quantile_cont(CAST(census_tract AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(census_tract AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(census_tract AS DOUBLE), 0.75) AS q3, CAST(max(census_tract) AS DOUBLE) AS max FROM ev_registrations HAVING count(census_tract) > 0
