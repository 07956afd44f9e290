-- Satisfied share among satisfied and unsatisfied answers per location.
SELECT work_location, avg(CASE WHEN satisfaction_with_remote_work = 'Satisfied' THEN 1.0
                               WHEN satisfaction_with_remote_work = 'Unsatisfied' THEN 0.0 END) AS satisfaction_rate
FROM survey_responses GROUP BY 1
