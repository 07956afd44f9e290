-- The staff table holds every staff record unchanged.
SELECT employee_id, first_name, last_name, department, salary, hire_date, manager_id, performance_score, project_count FROM employees
