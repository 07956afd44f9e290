-- Head count, mean score and total salary per hire year.
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS n_employees, avg(performance_score) AS avg_score,
       CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary
FROM employees GROUP BY 1
