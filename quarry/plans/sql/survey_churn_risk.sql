-- Respondents unsatisfied in over half their rows; their number as a percent of all rows.
WITH e AS (SELECT employee_id, 100.0 * count(*) FILTER (WHERE satisfaction_with_remote_work = 'Unsatisfied') / count(*) AS unsatisfied_pct
           FROM survey_responses GROUP BY 1),
     k AS (SELECT * FROM e WHERE unsatisfied_pct > 50)
SELECT employee_id, unsatisfied_pct, 100.0 * (SELECT count(*) FROM k) / (SELECT count(*) FROM survey_responses) AS churn_risk_pct FROM k
