-- Rows stamped after, and exactly at, 2024-12-01 00:00 per warehouse table.
SELECT 'f_order' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE load_dttm > TIMESTAMP '2024-12-01') AS BIGINT) AS changed,
       CAST(COUNT(*) FILTER (WHERE load_dttm = TIMESTAMP '2024-12-01') AS BIGINT) AS at_mark, MAX(load_dttm) AS latest
FROM f_order
UNION ALL
SELECT 'd_craftsman', COUNT(*), COUNT(*) FILTER (WHERE load_dttm > TIMESTAMP '2024-12-01'),
       COUNT(*) FILTER (WHERE load_dttm = TIMESTAMP '2024-12-01'), MAX(load_dttm) FROM d_craftsman
UNION ALL
SELECT 'd_customer', COUNT(*), COUNT(*) FILTER (WHERE load_dttm > TIMESTAMP '2024-12-01'),
       COUNT(*) FILTER (WHERE load_dttm = TIMESTAMP '2024-12-01'), MAX(load_dttm) FROM d_customer
UNION ALL
SELECT 'd_product', COUNT(*), COUNT(*) FILTER (WHERE load_dttm > TIMESTAMP '2024-12-01'),
       COUNT(*) FILTER (WHERE load_dttm = TIMESTAMP '2024-12-01'), MAX(load_dttm) FROM d_product
