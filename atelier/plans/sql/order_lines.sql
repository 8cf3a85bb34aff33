-- Every fact with its customer, product and craftsman rows.
SELECT c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       f.order_id, p.product_id, p.product_price, p.product_type, k.craftsman_id, f.order_status,
       CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS completion_days,
       strftime(f.order_created_date, '%Y-%m') AS report_period,
       f.load_dttm AS order_load_dttm, k.load_dttm AS craftsman_load_dttm,
       c.load_dttm AS customer_load_dttm, p.load_dttm AS product_load_dttm
FROM f_order f
JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_product p ON p.product_id = f.product_id
