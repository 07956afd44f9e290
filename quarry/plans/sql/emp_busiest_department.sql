-- Highest mean project count among departments with more than two rows.
SELECT department, avg(project_count) AS avg_projects, count(*) AS n_employees
FROM employees GROUP BY department HAVING count(*) > 2
ORDER BY avg_projects DESC NULLS LAST, department ASC NULLS LAST LIMIT 1
