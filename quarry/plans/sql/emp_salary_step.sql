-- Salary minus the previous hire's salary for staff with over three completed years on 2025-01-01.
WITH l AS (
  SELECT *, lag(salary) OVER (ORDER BY hire_date ASC NULLS LAST, employee_id) AS prev_salary,
         CAST(CASE WHEN hire_date IS NOT NULL THEN
           2025 - year(hire_date) - CASE WHEN month(hire_date) > 1 OR (month(hire_date) = 1 AND day(hire_date) > 1) THEN 1 ELSE 0 END
         END AS INTEGER) AS years_completed
  FROM employees)
SELECT employee_id, first_name, last_name, department, salary, hire_date, prev_salary, years_completed,
       CAST(CASE WHEN years_completed > 3 THEN salary - prev_salary END AS DECIMAL(11,2)) AS salary_step
FROM l
