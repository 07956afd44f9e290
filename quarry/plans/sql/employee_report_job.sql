-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'ingest_employees' AS report_name, CAST((SELECT count(*) FROM (
SELECT * FROM employees e
WHERE employee_id IS NOT NULL
  AND (SELECT count(*) FROM employees x WHERE x.employee_id = e.employee_id) = 1
  AND coalesce(length(first_name), 0) <= 50 AND coalesce(length(last_name), 0) <= 50 AND coalesce(length(department), 0) <= 50
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_top_paid' AS report_name, CAST((SELECT count(*) FROM (
SELECT employee_id, first_name, department, salary, CAST(r AS INTEGER) AS salary_rank FROM (
  SELECT *, rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS r FROM employees)
WHERE r <= 3
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_salary_step' AS report_name, CAST((SELECT count(*) FROM (
WITH l AS (
  SELECT *, lag(salary) OVER (ORDER BY hire_date ASC NULLS LAST, employee_id) AS prev_salary,
         CAST(CASE WHEN hire_date IS NOT NULL THEN
           2025 - year(hire_date) - CASE WHEN month(hire_date) > 1 OR (month(hire_date) = 1 AND day(hire_date) > 1) THEN 1 ELSE 0 END
         END AS INTEGER) AS years_completed
  FROM employees)
SELECT employee_id, first_name, last_name, department, salary, hire_date, prev_salary, years_completed,
       CAST(CASE WHEN years_completed > 3 THEN salary - prev_salary END AS DECIMAL(11,2)) AS salary_step
FROM l
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_manager_score' AS report_name, CAST((SELECT count(*) FROM (
SELECT manager_id, avg(performance_score) AS avg_score FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_busiest_department' AS report_name, CAST((SELECT count(*) FROM (
SELECT department, avg(project_count) AS avg_projects, count(*) AS n_employees
FROM employees GROUP BY department HAVING count(*) > 2
ORDER BY avg_projects DESC NULLS LAST, department ASC NULLS LAST LIMIT 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_above_mean_score' AS report_name, CAST((SELECT count(*) FROM (
SELECT employee_id, first_name, last_name, department, performance_score,
       (SELECT avg(performance_score) FROM employees) AS mean_score
FROM employees WHERE performance_score > (SELECT avg(performance_score) FROM employees)
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_hire_report' AS report_name, CAST((SELECT count(*) FROM (
SELECT hire_date, first_name, last_name, CAST(year(hire_date) AS INTEGER) AS hire_year,
       avg(performance_score) AS avg_score, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary
FROM employees GROUP BY hire_date, first_name, last_name
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_without_projects' AS report_name, CAST((SELECT count(*) FROM (
SELECT e.employee_id, e.first_name, e.last_name, e.department, m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM employees e LEFT JOIN employees m ON e.manager_id = m.employee_id WHERE e.project_count = 0
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_median_salary' AS report_name, CAST((SELECT count(*) FROM (
SELECT department, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS median_salary FROM employees GROUP BY department
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_bonus_eligible' AS report_name, CAST((SELECT count(*) FROM (
SELECT employee_id, first_name, last_name FROM employees WHERE performance_score > 85 AND project_count >= 5
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_top_department_staff' AS report_name, CAST((SELECT count(*) FROM (
WITH g AS (SELECT department, salary, sum(salary) AS s FROM employees GROUP BY department, salary),
     m AS (SELECT department FROM g WHERE s = (SELECT max(salary) FROM employees) AND department IS NOT NULL)
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.salary FROM employees e JOIN m ON e.department = m.department
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_above_department_pay' AS report_name, CAST((SELECT count(*) FROM (
WITH d AS (SELECT department, avg(CAST(salary AS DOUBLE)) AS a, sum(salary) AS s, count(salary) AS c
           FROM employees WHERE department IS NOT NULL GROUP BY department)
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.salary, d.a AS dept_avg_salary
FROM employees e JOIN d ON e.department = d.department WHERE e.salary * d.c > d.s
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_salary_rank' AS report_name, CAST((SELECT count(*) FROM (
SELECT employee_id, first_name, last_name, department, salary,
       CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS INTEGER) AS salary_rank
FROM employees
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_top_payroll' AS report_name, CAST((SELECT count(*) FROM (
SELECT department, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary FROM employees GROUP BY department
HAVING sum(salary) IS NOT NULL ORDER BY total_salary DESC, department ASC NULLS LAST LIMIT 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_largest_salary_step' AS report_name, CAST((SELECT count(*) FROM (
WITH l AS (SELECT *, salary - lag(salary) OVER (ORDER BY hire_date ASC NULLS LAST, employee_id) AS inc FROM employees)
SELECT employee_id, first_name, last_name, CAST(inc AS DECIMAL(11,2)) AS salary_increase
FROM l WHERE inc IS NOT NULL ORDER BY inc DESC, employee_id LIMIT 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'emp_team_compensation' AS report_name, CAST((SELECT count(*) FROM (
WITH r AS (SELECT manager_id, sum(salary) AS s FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id)
SELECT e.employee_id, e.first_name, e.last_name, CAST(e.salary + coalesce(r.s, 0) AS DECIMAL(21,2)) AS total_compensation
FROM employees e LEFT JOIN r ON r.manager_id = e.employee_id WHERE e.manager_id IS NULL
)) AS BIGINT) AS n_rows
