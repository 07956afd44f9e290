-- Department with the highest total salary.
SELECT department, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary FROM employees GROUP BY department
HAVING sum(salary) IS NOT NULL ORDER BY total_salary DESC, department ASC NULLS LAST LIMIT 1
