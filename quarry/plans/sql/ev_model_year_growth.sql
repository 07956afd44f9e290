-- Registrations per model year beside those of the year before, if there are any.
WITH y AS (SELECT model_year, count(*) AS n_rows FROM ev_registrations WHERE model_year IS NOT NULL GROUP BY 1)
SELECT a.model_year, a.n_rows, b.n_rows AS prev_rows, 100.0::DOUBLE * (a.n_rows - b.n_rows) / b.n_rows AS growth_pct
FROM y a LEFT JOIN y b ON b.model_year = a.model_year - 1
