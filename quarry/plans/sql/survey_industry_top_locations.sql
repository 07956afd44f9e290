-- Three locations with the highest satisfaction rate per industry.
WITH g AS (
  SELECT industry, work_location,
         avg(CASE WHEN satisfaction_with_remote_work = 'Satisfied' THEN 1.0
                  WHEN satisfaction_with_remote_work = 'Unsatisfied' THEN 0.0 END) AS satisfaction_rate
  FROM survey_responses WHERE industry IS NOT NULL AND work_location IS NOT NULL GROUP BY 1, 2)
SELECT industry, CAST(r AS INTEGER) AS location_rank, work_location, satisfaction_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY satisfaction_rate DESC, work_location) AS r
  FROM g WHERE satisfaction_rate IS NOT NULL) WHERE r <= 3
