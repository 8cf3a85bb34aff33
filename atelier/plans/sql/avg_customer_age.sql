-- Mean buyer age (as of 2025-01-01) over each month's lines.
WITH lines AS (
    SELECT strftime(f.order_created_date, '%Y-%m') AS report_period,
           date_part('year', age(TIMESTAMP '2025-01-01', CAST(c.customer_birthday AS TIMESTAMP))) AS a
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
)
SELECT report_period, AVG(a) AS avg_age, CAST(COUNT(a) AS BIGINT) AS lines FROM lines GROUP BY 1
