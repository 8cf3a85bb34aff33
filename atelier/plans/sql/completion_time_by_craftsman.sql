-- Count, mean, exact median and maximum days of done lines per craftsman.
WITH lines AS (
    SELECT f.craftsman_id, CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS d
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.order_status = 'done'
)
SELECT craftsman_id, CAST(COUNT(*) AS BIGINT) AS done_orders, AVG(d) AS mean_days,
       CAST(MEDIAN(d) AS DOUBLE) AS median_days, CAST(MAX(d) AS INTEGER) AS max_days
FROM lines WHERE d >= 0 GROUP BY 1
