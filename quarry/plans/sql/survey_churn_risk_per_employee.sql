-- Respondents unsatisfied in over half their rows, as a share of respondents.
WITH e AS (SELECT employee_id, 100.0 * count(*) FILTER (satisfaction_with_remote_work = 'Unsatisfied') / count(*) AS unsatisfied_pct
           FROM survey_responses GROUP BY employee_id),
     k AS (SELECT * FROM e WHERE unsatisfied_pct > 50)
SELECT employee_id, unsatisfied_pct,
       100.0 * (SELECT count(*) FROM k) / (SELECT count(DISTINCT employee_id) FROM survey_responses) AS churn_risk_pct
FROM k
