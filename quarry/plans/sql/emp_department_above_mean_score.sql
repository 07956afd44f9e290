-- Employees above their own department's mean score.
WITH d AS (SELECT department, avg(performance_score) AS m FROM employees WHERE department IS NOT NULL GROUP BY department)
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.performance_score, d.m AS dept_mean_score
FROM employees e JOIN d ON e.department = d.department WHERE e.performance_score > d.m
