-- Three products that each buyer lacks, by their likeness to those bought.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
      total DESC NULLS LAST, rating DESC NULLS LAST, sale_date DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1
), held AS (
  SELECT DISTINCT customer_id, product_id FROM cur
  WHERE product_id IN (SELECT product_id FROM products) AND customer_id IN (SELECT customer_id FROM shoppers)
), n AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL
), likeness AS (
  SELECT a.product_id AS had, b.product_id, count(*) / sqrt(any_value(na.n) * any_value(nb.n)) AS likeness
  FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
  GROUP BY ALL
), scores AS (
  SELECT h.customer_id, l.product_id, round(sum(l.likeness), 6) AS score
  FROM held h JOIN likeness l ON l.had = h.product_id
  WHERE NOT EXISTS (SELECT 1 FROM held x WHERE x.customer_id = h.customer_id AND x.product_id = l.product_id)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS position FROM scores WHERE score > 0)
SELECT customer_id, CAST(position AS INTEGER) AS position, product_id, score FROM ranked WHERE position <= 3
