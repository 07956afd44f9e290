-- Locations where under 40% of the answers are 'Satisfied'.
SELECT work_location, 100.0 * count(*) FILTER (satisfaction_with_remote_work = 'Satisfied') / count(*) AS satisfied_pct
FROM survey_responses GROUP BY work_location HAVING satisfied_pct < 40
