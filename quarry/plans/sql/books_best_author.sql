-- Author with the highest mean rating.
SELECT author, avg(user_rating) AS avg_rating FROM books WHERE author IS NOT NULL GROUP BY 1
HAVING avg(user_rating) IS NOT NULL ORDER BY avg_rating DESC, author LIMIT 1
