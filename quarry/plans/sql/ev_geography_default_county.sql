-- Registrations by county, missing ones under a default name.
SELECT coalesce(county, 'King') AS county, count(*) AS n_rows FROM ev_registrations GROUP BY 1
