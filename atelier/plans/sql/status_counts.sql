-- Orders by exact status per customer-month, with unknown and missing statuses.
WITH lines AS (
    SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period, f.order_status AS s
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
)
SELECT customer_id, report_period,
       CAST(COUNT(*) FILTER (WHERE s = 'created') AS BIGINT) AS count_order_created,
       CAST(COUNT(*) FILTER (WHERE s = 'in progress') AS BIGINT) AS count_order_in_progress,
       CAST(COUNT(*) FILTER (WHERE s = 'delivery') AS BIGINT) AS count_order_delivery,
       CAST(COUNT(*) FILTER (WHERE s = 'done') AS BIGINT) AS count_order_done,
       CAST(COUNT(*) FILTER (WHERE s <> 'done') AS BIGINT) AS count_order_not_done,
       CAST(COUNT(*) FILTER (WHERE s NOT IN ('created', 'in progress', 'delivery', 'done')) AS BIGINT) AS count_other_status,
       CAST(COUNT(*) FILTER (WHERE s IS NULL) AS BIGINT) AS count_null_status
FROM lines GROUP BY ALL
