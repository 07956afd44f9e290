-- Values over their declared length or decimal precision, per table and column.
SELECT 'employees' AS table_name, 'first_name' AS column_name, '50' AS limit_spec, count(*) FILTER (WHERE length(first_name) > 50) AS n_violations, CAST(max(length(first_name)) AS INTEGER) AS max_length FROM employees
UNION ALL SELECT 'employees' AS table_name, 'last_name' AS column_name, '50' AS limit_spec, count(*) FILTER (WHERE length(last_name) > 50) AS n_violations, CAST(max(length(last_name)) AS INTEGER) AS max_length FROM employees
UNION ALL SELECT 'employees' AS table_name, 'department' AS column_name, '50' AS limit_spec, count(*) FILTER (WHERE length(department) > 50) AS n_violations, CAST(max(length(department)) AS INTEGER) AS max_length FROM employees
UNION ALL SELECT 'employees', 'salary', 'decimal(10,2)', count(*) FILTER (WHERE salary IS NOT NULL AND (abs(salary) >= 100000000 OR salary <> round(salary, 2))), CAST(NULL AS INTEGER) FROM employees
UNION ALL SELECT 'cities' AS table_name, 'city_name' AS column_name, '10' AS limit_spec, count(*) FILTER (WHERE length(city_name) > 10) AS n_violations, CAST(max(length(city_name)) AS INTEGER) AS max_length FROM cities
UNION ALL SELECT 'shoppers' AS table_name, 'customer_name' AS column_name, '18' AS limit_spec, count(*) FILTER (WHERE length(customer_name) > 18) AS n_violations, CAST(max(length(customer_name)) AS INTEGER) AS max_length FROM shoppers
UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, '35' AS limit_spec, count(*) FILTER (WHERE length(product_name) > 35) AS n_violations, CAST(max(length(product_name)) AS INTEGER) AS max_length FROM products
UNION ALL SELECT 'survey_responses' AS table_name, 'employee_id' AS column_name, '15' AS limit_spec, count(*) FILTER (WHERE length(employee_id) > 15) AS n_violations, CAST(max(length(employee_id)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'gender' AS column_name, '25' AS limit_spec, count(*) FILTER (WHERE length(gender) > 25) AS n_violations, CAST(max(length(gender)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'job_role' AS column_name, '25' AS limit_spec, count(*) FILTER (WHERE length(job_role) > 25) AS n_violations, CAST(max(length(job_role)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'industry' AS column_name, '25' AS limit_spec, count(*) FILTER (WHERE length(industry) > 25) AS n_violations, CAST(max(length(industry)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'region' AS column_name, '25' AS limit_spec, count(*) FILTER (WHERE length(region) > 25) AS n_violations, CAST(max(length(region)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'work_location' AS column_name, '15' AS limit_spec, count(*) FILTER (WHERE length(work_location) > 15) AS n_violations, CAST(max(length(work_location)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'physical_activity' AS column_name, '15' AS limit_spec, count(*) FILTER (WHERE length(physical_activity) > 15) AS n_violations, CAST(max(length(physical_activity)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'sleep_quality' AS column_name, '15' AS limit_spec, count(*) FILTER (WHERE length(sleep_quality) > 15) AS n_violations, CAST(max(length(sleep_quality)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'stress_level' AS column_name, '20' AS limit_spec, count(*) FILTER (WHERE length(stress_level) > 20) AS n_violations, CAST(max(length(stress_level)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'mental_health_condition' AS column_name, '20' AS limit_spec, count(*) FILTER (WHERE length(mental_health_condition) > 20) AS n_violations, CAST(max(length(mental_health_condition)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'productivity_change' AS column_name, '20' AS limit_spec, count(*) FILTER (WHERE length(productivity_change) > 20) AS n_violations, CAST(max(length(productivity_change)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'satisfaction_with_remote_work' AS column_name, '20' AS limit_spec, count(*) FILTER (WHERE length(satisfaction_with_remote_work) > 20) AS n_violations, CAST(max(length(satisfaction_with_remote_work)) AS INTEGER) AS max_length FROM survey_responses
UNION ALL SELECT 'survey_responses' AS table_name, 'access_to_mental_health_resources' AS column_name, '4' AS limit_spec, count(*) FILTER (WHERE length(access_to_mental_health_resources) > 4) AS n_violations, CAST(max(length(access_to_mental_health_resources)) AS INTEGER) AS max_length FROM survey_responses
