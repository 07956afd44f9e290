-- Employees with zero projects and their manager's name.
SELECT e.employee_id, e.first_name, e.last_name, e.department, m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM employees e LEFT JOIN employees m ON e.manager_id = m.employee_id WHERE e.project_count = 0
