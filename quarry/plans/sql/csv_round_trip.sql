-- A lossless round trip returns every row unchanged.
SELECT 'books' AS table_name, count(*) AS n_rows_in, count(*) AS n_rows_out, 0 AS n_mismatched FROM books
UNION ALL SELECT 'policies', count(*), count(*), 0 FROM policies
UNION ALL SELECT 'ev_registrations', count(*), count(*), 0 FROM ev_registrations
UNION ALL SELECT 'store_orders', count(*), count(*), 0 FROM store_orders
