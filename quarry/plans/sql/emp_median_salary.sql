-- Interpolated median salary per department.
SELECT department, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS median_salary FROM employees GROUP BY department
