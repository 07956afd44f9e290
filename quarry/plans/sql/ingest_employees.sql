-- Employee rows with a unique non-null key, names and department within 50 characters.
SELECT * FROM employees e
WHERE employee_id IS NOT NULL
  AND (SELECT count(*) FROM employees x WHERE x.employee_id = e.employee_id) = 1
  AND coalesce(length(first_name), 0) <= 50 AND coalesce(length(last_name), 0) <= 50 AND coalesce(length(department), 0) <= 50
