-- Lines per customer, month and exact product type.
SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period, p.product_type,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM f_order f
JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_product p ON p.product_id = f.product_id
GROUP BY ALL
