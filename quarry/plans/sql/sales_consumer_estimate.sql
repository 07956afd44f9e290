-- 25% of each city's population in millions, rounded half away from zero with integer arithmetic.
SELECT city_id, city_name,
       CAST((CAST(population AS HUGEINT) * 25 * 200 + 100000000) // 200000000 AS DOUBLE) / 100 AS consumers_millions,
       city_rank
FROM cities
