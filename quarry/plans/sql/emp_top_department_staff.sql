-- Staff of departments with a (department, salary) group summing to the top salary, once per group.
WITH g AS (SELECT department, salary, sum(salary) AS s FROM employees GROUP BY department, salary),
     m AS (SELECT department FROM g WHERE s = (SELECT max(salary) FROM employees) AND department IS NOT NULL)
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.salary FROM employees e JOIN m ON e.department = m.department
