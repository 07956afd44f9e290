-- Own salary plus direct reports' salaries for employees without a manager.
WITH r AS (SELECT manager_id, sum(salary) AS s FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id)
SELECT e.employee_id, e.first_name, e.last_name, CAST(e.salary + coalesce(r.s, 0) AS DECIMAL(21,2)) AS total_compensation
FROM employees e LEFT JOIN r ON r.manager_id = e.employee_id WHERE e.manager_id IS NULL
