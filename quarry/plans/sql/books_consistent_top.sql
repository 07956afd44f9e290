-- Titles among the ten top rows by rating, by reviews and by price.
SELECT name FROM (SELECT name FROM books WHERE user_rating IS NOT NULL ORDER BY user_rating DESC, row_id LIMIT 10) WHERE name IS NOT NULL
INTERSECT
SELECT name FROM (SELECT name FROM books WHERE reviews IS NOT NULL ORDER BY reviews DESC, row_id LIMIT 10) WHERE name IS NOT NULL
INTERSECT
SELECT name FROM (SELECT name FROM books WHERE price IS NOT NULL ORDER BY price DESC, row_id LIMIT 10) WHERE name IS NOT NULL
