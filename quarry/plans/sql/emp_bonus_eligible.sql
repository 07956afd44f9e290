-- Score over 85 and at least five projects.
SELECT employee_id, first_name, last_name FROM employees WHERE performance_score > 85 AND project_count >= 5
