-- Rows at the highest and lowest rating.
SELECT row_id, 'highest' AS extreme, name, author, user_rating FROM books WHERE user_rating = (SELECT max(user_rating) FROM books)
UNION ALL
SELECT row_id, 'lowest' AS extreme, name, author, user_rating FROM books WHERE user_rating = (SELECT min(user_rating) FROM books)
