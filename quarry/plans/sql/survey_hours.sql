-- Mean weekly hours per productivity change.
SELECT productivity_change, avg(hours_worked_per_week) AS avg_hours FROM survey_responses GROUP BY 1
