-- Truncated percentage of rows per region with a condition other than 'None'.
SELECT region, CAST(100 * count(*) FILTER (WHERE mental_health_condition IS NOT NULL AND mental_health_condition <> 'None') // count(*) AS BIGINT) AS condition_pct
FROM survey_responses GROUP BY 1
