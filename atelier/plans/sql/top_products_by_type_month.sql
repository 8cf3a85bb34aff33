-- The three most ordered products per month and exact type, ties to the smaller id.
WITH counts AS (
    SELECT strftime(f.order_created_date, '%Y-%m') AS report_period, p.product_type, f.product_id, COUNT(*) AS orders
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY report_period, product_type ORDER BY orders DESC, product_id) AS rk
    FROM counts
)
SELECT report_period, product_type, CAST(rk AS INTEGER) AS rank, product_id, CAST(orders AS BIGINT) AS orders
FROM ranked WHERE rk <= 3
