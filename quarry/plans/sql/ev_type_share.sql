-- Count and percentage by vehicle type.
WITH g AS (SELECT electric_vehicle_type, count(*) AS n FROM ev_registrations WHERE electric_vehicle_type IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(n) AS total FROM g)
SELECT electric_vehicle_type, n AS n_rows, CAST((CAST(n AS HUGEINT) * 100 * 20 + total) // (2 * total) AS DOUBLE) / 10 AS pct FROM g, t
