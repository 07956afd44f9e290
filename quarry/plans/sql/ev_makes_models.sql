-- Registrations by make and by model.
SELECT 'make' AS column_name, make AS value, count(*) AS n_rows FROM ev_registrations WHERE make IS NOT NULL GROUP BY 2
UNION ALL SELECT 'model', model, count(*) FROM ev_registrations WHERE model IS NOT NULL GROUP BY 2
