-- Truncated percentages of good and poor sleepers per productivity change.
SELECT productivity_change,
       CAST(100 * count(*) FILTER (WHERE sleep_quality = 'Good') // count(*) AS BIGINT) AS good_sleep_pct,
       CAST(100 * count(*) FILTER (WHERE sleep_quality = 'Poor') // count(*) AS BIGINT) AS poor_sleep_pct
FROM survey_responses GROUP BY 1
