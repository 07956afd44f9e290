-- Mean score of each manager's reports.
SELECT manager_id, avg(performance_score) AS avg_score FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id
