-- Employees paid above their department's mean salary.
WITH d AS (SELECT department, avg(CAST(salary AS DOUBLE)) AS a, sum(salary) AS s, count(salary) AS c
           FROM employees WHERE department IS NOT NULL GROUP BY department)
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.salary, d.a AS dept_avg_salary
FROM employees e JOIN d ON e.department = d.department WHERE e.salary * d.c > d.s
