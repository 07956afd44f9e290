-- Each name in the tidy spelling that most rows hold.
WITH held AS (
  SELECT 'employees' AS table_name, 'department' AS column_name, department AS stored_value FROM employees
  UNION ALL SELECT 'books', 'author', author FROM books
  UNION ALL SELECT 'store_orders', 'customer_name', customer_name FROM store_orders),
counts AS (SELECT table_name, column_name, stored_value, count(*) AS n_rows FROM held WHERE stored_value IS NOT NULL GROUP BY 1, 2, 3),
tidy AS (SELECT *, nullif(trim(regexp_replace(stored_value, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS tidy FROM counts),
forms AS (SELECT table_name, column_name, lower(tidy) AS name, tidy, sum(n_rows) AS held FROM tidy WHERE tidy IS NOT NULL GROUP BY 1, 2, 3, 4),
best AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name, name ORDER BY held DESC, tidy) AS rn FROM forms)
SELECT t.table_name, t.column_name, t.stored_value, b.tidy AS clean_value, t.n_rows
FROM tidy t LEFT JOIN best b ON b.table_name = t.table_name AND b.column_name = t.column_name AND b.name = lower(t.tidy) AND b.rn = 1
