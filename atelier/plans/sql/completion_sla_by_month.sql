-- Done lines completed within 7, 14 and 30 days per creation month.
WITH lines AS (
    SELECT strftime(f.order_created_date, '%Y-%m') AS report_period,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS d
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.order_status = 'done'
)
SELECT report_period, CAST(COUNT(*) AS BIGINT) AS done_orders,
       CAST(COUNT(*) FILTER (WHERE d <= 7) AS BIGINT) AS within_7,
       CAST(COUNT(*) FILTER (WHERE d <= 14) AS BIGINT) AS within_14,
       CAST(COUNT(*) FILTER (WHERE d <= 30) AS BIGINT) AS within_30,
       CAST(COUNT(*) FILTER (WHERE d <= 7) AS DOUBLE) / COUNT(*) AS share_within_7
FROM lines WHERE d >= 0 GROUP BY 1
