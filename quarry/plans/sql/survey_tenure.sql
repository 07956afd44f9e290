-- Mean of per-respondent satisfaction rates by tenure band.
WITH p AS (
  SELECT employee_id, years_of_experience,
         avg(CASE WHEN satisfaction_with_remote_work = 'Satisfied' THEN 1.0
                  WHEN satisfaction_with_remote_work = 'Unsatisfied' THEN 0.0 END) AS rate
  FROM survey_responses GROUP BY 1, 2)
SELECT CASE WHEN years_of_experience < 1 THEN '0-1 years'
            WHEN years_of_experience BETWEEN 1 AND 3 THEN '1-3 years'
            WHEN years_of_experience BETWEEN 4 AND 5 THEN '3-5 years'
            ELSE '5+ years' END AS tenure_group,
       avg(rate) AS avg_satisfaction_rate
FROM p GROUP BY 1
