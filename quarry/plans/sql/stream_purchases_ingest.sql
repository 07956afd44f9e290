-- Every distinct purchases row once.
SELECT DISTINCT * FROM purchases
