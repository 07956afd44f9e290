-- Salary ranks 1..3 per department, highest first, null salaries first, ties kept.
SELECT employee_id, first_name, department, salary, CAST(r AS INTEGER) AS salary_rank FROM (
  SELECT *, rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS r FROM employees)
WHERE r <= 3
