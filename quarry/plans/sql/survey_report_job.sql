-- Row counts of every report the job writes; each count comes from that report's own SQL.
SELECT 'check_column_limits' AS report_name, CAST((SELECT count(*) FROM (
SELECT 'survey_responses' AS table_name, 'employee_id' AS column_name, '15' AS limit_spec, count(*) FILTER (WHERE length(employee_id) > 15) AS n_violations, CAST(max(length(employee_id)) AS INTEGER) AS max_length FROM survey_responses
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
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_meeting_roles' AS report_name, CAST((SELECT count(*) FROM (
SELECT job_role, avg(number_of_virtual_meetings) AS avg_meetings FROM survey_responses GROUP BY job_role
ORDER BY avg_meetings DESC NULLS LAST, job_role ASC NULLS LAST LIMIT 5
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_balance' AS report_name, CAST((SELECT count(*) FROM (
SELECT mental_health_condition, avg(work_life_balance_rating) AS avg_work_life_balance FROM survey_responses GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_hours' AS report_name, CAST((SELECT count(*) FROM (
SELECT productivity_change, avg(hours_worked_per_week) AS avg_hours FROM survey_responses GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_satisfaction' AS report_name, CAST((SELECT count(*) FROM (
SELECT work_location, avg(CASE WHEN satisfaction_with_remote_work = 'Satisfied' THEN 1.0
                               WHEN satisfaction_with_remote_work = 'Unsatisfied' THEN 0.0 END) AS satisfaction_rate
FROM survey_responses GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_condition_rate' AS report_name, CAST((SELECT count(*) FROM (
SELECT region, CAST(100 * count(*) FILTER (WHERE mental_health_condition IS NOT NULL AND mental_health_condition <> 'None') // count(*) AS BIGINT) AS condition_pct
FROM survey_responses GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_sleep_rates' AS report_name, CAST((SELECT count(*) FROM (
SELECT productivity_change,
       CAST(100 * count(*) FILTER (WHERE sleep_quality = 'Good') // count(*) AS BIGINT) AS good_sleep_pct,
       CAST(100 * count(*) FILTER (WHERE sleep_quality = 'Poor') // count(*) AS BIGINT) AS poor_sleep_pct
FROM survey_responses GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_industry_satisfaction' AS report_name, CAST((SELECT count(*) FROM (
SELECT work_location, industry,
       avg(CASE WHEN satisfaction_with_remote_work = 'Satisfied' THEN 1.0
                WHEN satisfaction_with_remote_work = 'Unsatisfied' THEN 0.0 END) AS satisfaction_rate
FROM survey_responses GROUP BY 1, 2
ORDER BY industry ASC NULLS LAST, work_location ASC NULLS LAST, satisfaction_rate DESC NULLS LAST LIMIT 3
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_churn_risk' AS report_name, CAST((SELECT count(*) FROM (
WITH e AS (SELECT employee_id, 100.0 * count(*) FILTER (WHERE satisfaction_with_remote_work = 'Unsatisfied') / count(*) AS unsatisfied_pct
           FROM survey_responses GROUP BY 1),
     k AS (SELECT * FROM e WHERE unsatisfied_pct > 50)
SELECT employee_id, unsatisfied_pct, 100.0 * (SELECT count(*) FROM k) / (SELECT count(*) FROM survey_responses) AS churn_risk_pct FROM k
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_tenure' AS report_name, CAST((SELECT count(*) FROM (
WITH p AS (
  SELECT employee_id, years_of_experience,
         avg(CASE WHEN satisfaction_with_remote_work = 'Satisfied' THEN 1.0
                  WHEN satisfaction_with_remote_work = 'Unsatisfied' THEN 0.0 END) AS rate
  FROM survey_responses GROUP BY 1, 2)
SELECT CASE WHEN years_of_experience < 1 THEN '0-1 years'
            WHEN years_of_experience BETWEEN 1 AND 3 THEN '1-3 years'
            WHEN years_of_experience BETWEEN 4 AND 5 THEN '3-5 years'
            ELSE '5+ years' END AS tenure_group,
       avg(rate) AS avg_satisfaction_rate
FROM p GROUP BY 1
)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'survey_weak_locations' AS report_name, CAST((SELECT count(*) FROM (
SELECT * FROM (
  SELECT work_location, 100.0 * count(*) FILTER (WHERE satisfaction_with_remote_work IN ('Satisfied', 'Unsatisfied')) / count(*) AS satisfaction_rate
  FROM survey_responses GROUP BY 1) WHERE satisfaction_rate < 40
)) AS BIGINT) AS n_rows
