-- Mean work-life balance per mental-health condition.
SELECT mental_health_condition, avg(work_life_balance_rating) AS avg_work_life_balance FROM survey_responses GROUP BY 1
