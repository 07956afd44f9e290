-- Five job roles with the most virtual meetings on average.
SELECT job_role, avg(number_of_virtual_meetings) AS avg_meetings FROM survey_responses GROUP BY job_role
ORDER BY avg_meetings DESC NULLS LAST, job_role ASC NULLS LAST LIMIT 5
