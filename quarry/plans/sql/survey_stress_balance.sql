-- Mean work-life balance per stress level.
SELECT stress_level, avg(work_life_balance_rating) AS avg_work_life_balance FROM survey_responses GROUP BY 1
