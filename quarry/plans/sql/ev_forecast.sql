-- Registrations projected at 5% a year for 2026-2030.
SELECT CAST(2025 + i AS INTEGER) AS year, (SELECT count(*) FROM ev_registrations) * pow(1.05, i) AS projected FROM range(1, 6) t(i)
