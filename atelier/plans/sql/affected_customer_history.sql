-- All lines of customers with a line changed after 2024-12-01 00:00.
WITH lines AS (
    SELECT f.customer_id, f.order_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
           (f.load_dttm > TIMESTAMP '2024-12-01' OR k.load_dttm > TIMESTAMP '2024-12-01'
            OR c.load_dttm > TIMESTAMP '2024-12-01' OR p.load_dttm > TIMESTAMP '2024-12-01') AS changed
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
)
SELECT order_id, customer_id, report_period, changed FROM lines
WHERE customer_id IN (SELECT customer_id FROM lines WHERE changed)
