-- All staff of the department with the highest total salary.
WITH t AS (SELECT department, sum(salary) AS s FROM employees WHERE department IS NOT NULL GROUP BY department HAVING sum(salary) IS NOT NULL
           ORDER BY s DESC, department LIMIT 1)
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.salary FROM employees e JOIN t ON e.department = t.department
