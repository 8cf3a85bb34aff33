-- Open lines (not exactly 'done', no completion date) created over 30 days before 2025-01-01.
SELECT f.order_id, f.craftsman_id, f.customer_id, f.order_status, f.order_created_date,
       CAST(DATE '2025-01-01' - f.order_created_date AS INTEGER) AS days_open
FROM f_order f
JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_product p ON p.product_id = f.product_id
WHERE (f.order_status IS DISTINCT FROM 'done') AND f.order_completion_date IS NULL
  AND DATE '2025-01-01' - f.order_created_date > 30
