-- Valid shoppers with a flag for a known city.
SELECT customer_id, customer_name, city_id,
       CASE WHEN city_id IS NULL THEN NULL ELSE city_id IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL) END AS city_known
FROM shoppers s
WHERE customer_id IS NOT NULL AND (SELECT count(*) FROM shoppers x WHERE x.customer_id = s.customer_id) = 1
  AND coalesce(length(customer_name), 0) <= 18
