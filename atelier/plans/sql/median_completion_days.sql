-- Exact interpolated median of completion days per customer-month.
WITH lines AS (
    SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS d
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
)
SELECT customer_id, report_period, CAST(COUNT(d) AS BIGINT) AS completed,
       CAST(ROUND(MEDIAN(d), 1) AS DECIMAL(10,1)) AS median_time_order_completed
FROM lines GROUP BY ALL
