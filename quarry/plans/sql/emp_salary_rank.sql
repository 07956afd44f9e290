-- Every employee's salary rank in the department.
SELECT employee_id, first_name, last_name, department, salary,
       CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS INTEGER) AS salary_rank
FROM employees
