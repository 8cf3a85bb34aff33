-- Monthly customer report over the warehouse, one row per customer and
-- creation month. Winners: the month's product type with most lines (ties to
-- the smallest type, NULL last) and the customer's craftsman with most lines
-- over all months (ties to the smallest id).
WITH lines AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_price, p.product_type,
           f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS completion_days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
),
measures AS (
    SELECT customer_id, report_period,
           SUM(product_price) AS money,
           COUNT(*) AS n,
           CAST(SUM(product_price) * 100 AS HUGEINT) AS cents,
           MEDIAN(completion_days) AS med,
           COUNT(*) FILTER (WHERE order_status = 'created') AS c_created,
           COUNT(*) FILTER (WHERE order_status = 'in progress') AS c_progress,
           COUNT(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
           COUNT(*) FILTER (WHERE order_status = 'done') AS c_done,
           COUNT(*) FILTER (WHERE order_status <> 'done') AS c_not_done
    FROM lines GROUP BY customer_id, report_period
),
cat AS (
    SELECT customer_id, report_period, product_type,
           ROW_NUMBER() OVER (PARTITION BY customer_id, report_period
                              ORDER BY COUNT(*) DESC, product_type ASC NULLS LAST) AS rk
    FROM lines GROUP BY customer_id, report_period, product_type
),
craft AS (
    SELECT customer_id, craftsman_id,
           ROW_NUMBER() OVER (PARTITION BY customer_id
                              ORDER BY COUNT(*) DESC, craftsman_id ASC) AS rk
    FROM lines GROUP BY customer_id, craftsman_id
)
SELECT m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       CAST(m.money AS DECIMAL(15,2)) AS customer_money,
       CAST(ROUND(m.money * 0.1) AS BIGINT) AS platform_money,
       CAST(m.n AS BIGINT) AS count_order,
       CAST(CAST(sign(m.cents) * ((2 * abs(m.cents) + m.n) // (2 * m.n)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(10,2)) AS avg_price_order,
       CAST(ROUND(m.med, 1) AS DECIMAL(10,1)) AS median_time_order_completed,
       t.product_type AS top_product_category,
       CAST(k.craftsman_id AS VARCHAR) AS top_craftsman_id,
       CAST(m.c_created AS BIGINT) AS count_order_created,
       CAST(m.c_progress AS BIGINT) AS count_order_in_progress,
       CAST(m.c_delivery AS BIGINT) AS count_order_delivery,
       CAST(m.c_done AS BIGINT) AS count_order_done,
       CAST(m.c_not_done AS BIGINT) AS count_order_not_done,
       m.report_period
FROM measures m
JOIN cat t ON t.customer_id = m.customer_id AND t.report_period = m.report_period AND t.rk = 1
JOIN craft k ON k.customer_id = m.customer_id AND k.rk = 1
JOIN d_customer c ON c.customer_id = m.customer_id
