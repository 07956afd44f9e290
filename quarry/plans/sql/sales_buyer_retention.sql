-- Buyers by month of first purchase, and how many of them buy in each later month.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
), active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM cur
  WHERE sale_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)),
since AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS n_cohort FROM since GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_buyers, any_value(n_cohort) AS n_cohort
FROM since JOIN sizes USING (cohort_month) GROUP BY 1, 2
