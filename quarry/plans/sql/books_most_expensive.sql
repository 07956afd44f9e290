-- Ten (name, rating, reviews) groups with the highest maximum price.
SELECT name, user_rating, reviews, max(price) AS max_price FROM books
WHERE name IS NOT NULL AND user_rating IS NOT NULL AND reviews IS NOT NULL
GROUP BY 1, 2, 3 HAVING max(price) IS NOT NULL ORDER BY max_price DESC, name, user_rating, reviews LIMIT 10
