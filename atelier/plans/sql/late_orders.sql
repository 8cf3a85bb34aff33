-- Facts loaded after 2024-12-01 00:00 into months before December 2024.
SELECT order_id, customer_id, strftime(order_created_date, '%Y-%m') AS report_period, order_created_date, load_dttm,
       CAST(CAST(load_dttm AS DATE) - order_created_date AS INTEGER) AS lag_days
FROM f_order
WHERE load_dttm > TIMESTAMP '2024-12-01 00:00:00' AND order_created_date < DATE '2024-12-01'
