-- Locations where under 40% of rows answered satisfied or unsatisfied.
SELECT * FROM (
  SELECT work_location, 100.0 * count(*) FILTER (WHERE satisfaction_with_remote_work IN ('Satisfied', 'Unsatisfied')) / count(*) AS satisfaction_rate
  FROM survey_responses GROUP BY 1) WHERE satisfaction_rate < 40
