-- Lifetime spend, lines, active months and first and last month per customer.
WITH lines AS (
    SELECT f.customer_id, p.product_price, strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), m AS (
    SELECT customer_id, SUM(product_price) AS money, COUNT(*) AS n, COUNT(DISTINCT report_period) AS months,
           MIN(report_period) AS first_period, MAX(report_period) AS last_period,
           CAST(SUM(product_price) * 100 AS HUGEINT) AS cents
    FROM lines GROUP BY 1
)
SELECT customer_id, CAST(money AS DECIMAL(18,2)) AS money, CAST(n AS BIGINT) AS orders, CAST(months AS BIGINT) AS months,
       first_period, last_period,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price_order
FROM m
