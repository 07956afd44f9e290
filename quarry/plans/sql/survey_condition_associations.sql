-- Chi-square and Cramer's V over every pair of an answer and a condition, seen or not.
WITH long AS (
  UNPIVOT (SELECT mental_health_condition AS cond, CAST(COLUMNS(* EXCLUDE (employee_id, mental_health_condition)) AS VARCHAR)
           FROM survey_responses WHERE mental_health_condition IS NOT NULL)
  ON COLUMNS(* EXCLUDE (cond)) INTO NAME question VALUE answer
), a AS (SELECT question, answer, count(*) AS n FROM long GROUP BY ALL
), c AS (SELECT question, cond, count(*) AS n FROM long GROUP BY ALL
), o AS (SELECT question, answer, cond, count(*) AS n FROM long GROUP BY ALL
), t AS (SELECT question, count(*) AS n, least(count(DISTINCT answer), count(DISTINCT cond)) AS m FROM long GROUP BY ALL
), e AS (
  SELECT a.question, a.n * c.n / t.n AS expected, coalesce(o.n, 0) AS observed
  FROM a JOIN c USING (question) JOIN t USING (question) LEFT JOIN o USING (question, answer, cond)
), x AS (SELECT question, sum((observed - expected) ^ 2 / expected) AS chi_square FROM e GROUP BY ALL)
SELECT question, t.n AS n_rows, chi_square, CASE WHEN m > 1 THEN sqrt(chi_square / (t.n * (m - 1))) END AS cramers_v
FROM x JOIN t USING (question)
