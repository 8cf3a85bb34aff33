-- Monthly seller report per craftsman and creation month.
WITH lines AS (
    SELECT f.craftsman_id, f.customer_id, p.product_type, p.product_price, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS d,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), m AS (
    SELECT craftsman_id, report_period, SUM(product_price) AS money, COUNT(*) AS n,
           CAST(SUM(product_price) * 100 AS HUGEINT) AS cents, COUNT(DISTINCT customer_id) AS customers,
           MEDIAN(d) AS med,
           COUNT(*) FILTER (WHERE order_status = 'done') AS done,
           COUNT(*) FILTER (WHERE order_status <> 'done') AS not_done
    FROM lines GROUP BY ALL
), cat AS (
    SELECT craftsman_id, report_period, product_type,
           ROW_NUMBER() OVER (PARTITION BY craftsman_id, report_period
                              ORDER BY COUNT(*) DESC, product_type ASC NULLS LAST) AS rk
    FROM lines GROUP BY craftsman_id, report_period, product_type
)
SELECT m.craftsman_id, m.report_period, k.craftsman_name, k.craftsman_email,
       CAST(m.money AS DECIMAL(15,2)) AS craftsman_money,
       CAST(ROUND(m.money * 0.1) AS BIGINT) AS platform_money,
       CAST(m.n AS BIGINT) AS count_order, CAST(m.customers AS BIGINT) AS count_customers,
       CAST(CAST(sign(m.cents) * ((2 * abs(m.cents) + m.n) // (2 * m.n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price_order,
       CAST(ROUND(m.med, 1) AS DECIMAL(10,1)) AS median_time_order_completed,
       t.product_type AS top_product_category,
       CAST(m.done AS BIGINT) AS count_order_done, CAST(m.not_done AS BIGINT) AS count_order_not_done
FROM m
JOIN cat t ON t.craftsman_id = m.craftsman_id AND t.report_period = m.report_period AND t.rk = 1
JOIN d_craftsman k ON k.craftsman_id = m.craftsman_id
