-- Every version of each sale, and when it was current.
WITH v AS (SELECT *, row_number() OVER (PARTITION BY sale_id, loaded_at ORDER BY total DESC NULLS LAST, rating DESC NULLS LAST,
    sale_date DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn FROM purchases),
w AS (SELECT *, lead(loaded_at) OVER (PARTITION BY sale_id ORDER BY loaded_at) AS valid_to FROM v WHERE rn = 1)
SELECT sale_id, sale_date, product_id, customer_id, total, rating, loaded_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM w
