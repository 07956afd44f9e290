-- Everyone below each employee, found level by level; nobody is in their own organisation.
WITH RECURSIVE below(boss, employee_id, level) AS (
  SELECT m.employee_id, e.employee_id, 1 FROM employees e JOIN employees m ON e.manager_id = m.employee_id WHERE e.employee_id <> m.employee_id
  UNION
  SELECT b.boss, e.employee_id, b.level + 1 FROM below b JOIN employees e ON e.manager_id = b.employee_id
  WHERE e.employee_id <> b.boss AND b.level < 60),
once AS (SELECT boss, employee_id, min(level) AS level FROM below GROUP BY 1, 2)
SELECT m.employee_id, m.first_name, m.last_name, count(*) AS n_staff, CAST(max(o.level) AS INTEGER) AS n_levels, CAST(sum(e.salary) AS DECIMAL(20, 2)) AS staff_salary
FROM once o JOIN employees e ON e.employee_id = o.employee_id JOIN employees m ON m.employee_id = o.boss GROUP BY 1, 2, 3
