-- Rate per location and industry; first three rows in industry, location order.
SELECT work_location, industry,
       avg(CASE WHEN satisfaction_with_remote_work = 'Satisfied' THEN 1.0
                WHEN satisfaction_with_remote_work = 'Unsatisfied' THEN 0.0 END) AS satisfaction_rate
FROM survey_responses GROUP BY 1, 2
ORDER BY industry ASC NULLS LAST, work_location ASC NULLS LAST, satisfaction_rate DESC NULLS LAST LIMIT 3
