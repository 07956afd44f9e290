-- Managers with their reports' count and salaries and the combined pay.
WITH r AS (SELECT manager_id, count(*) AS n, sum(salary) AS s FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id)
SELECT e.employee_id, e.first_name, e.last_name, CAST(r.n AS BIGINT) AS n_reports, CAST(r.s AS DECIMAL(20,2)) AS reports_salary,
       CAST(e.salary + coalesce(r.s, 0) AS DECIMAL(21,2)) AS total_compensation
FROM employees e JOIN r ON r.manager_id = e.employee_id
