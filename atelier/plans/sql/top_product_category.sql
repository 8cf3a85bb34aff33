-- The type with most lines per customer-month; ties to the smallest, NULL last.
WITH counts AS (
    SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period, p.product_type,
           COUNT(*) AS n
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, report_period
                                 ORDER BY n DESC, product_type ASC NULLS LAST) AS rk
    FROM counts
)
SELECT customer_id, report_period, product_type AS top_product_category, CAST(n AS BIGINT) AS orders
FROM ranked WHERE rk = 1
