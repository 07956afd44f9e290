-- Employees above the company mean score.
SELECT employee_id, first_name, last_name, department, performance_score,
       (SELECT avg(performance_score) FROM employees) AS mean_score
FROM employees WHERE performance_score > (SELECT avg(performance_score) FROM employees)
