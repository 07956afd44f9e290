-- Per hire date and name: hire year, mean score, total salary.
SELECT hire_date, first_name, last_name, CAST(year(hire_date) AS INTEGER) AS hire_year,
       avg(performance_score) AS avg_score, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary
FROM employees GROUP BY hire_date, first_name, last_name
