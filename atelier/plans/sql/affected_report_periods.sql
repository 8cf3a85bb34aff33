-- Customer-months with changed lines and whether an unchanged line exists there.
WITH lines AS (
    SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
           (f.load_dttm > TIMESTAMP '2024-12-01' OR k.load_dttm > TIMESTAMP '2024-12-01'
            OR c.load_dttm > TIMESTAMP '2024-12-01' OR p.load_dttm > TIMESTAMP '2024-12-01') AS changed
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
)
SELECT customer_id, report_period, CAST(COUNT(*) FILTER (WHERE changed) AS BIGINT) AS changed_lines,
       COUNT(*) FILTER (WHERE NOT changed) > 0 AS reported
FROM lines GROUP BY ALL HAVING COUNT(*) FILTER (WHERE changed) > 0
