-- The largest rise over the previously hired employee's salary.
WITH l AS (SELECT *, salary - lag(salary) OVER (ORDER BY hire_date ASC NULLS LAST, employee_id) AS inc FROM employees)
SELECT employee_id, first_name, last_name, CAST(inc AS DECIMAL(11,2)) AS salary_increase
FROM l WHERE inc IS NOT NULL ORDER BY inc DESC, employee_id LIMIT 1
