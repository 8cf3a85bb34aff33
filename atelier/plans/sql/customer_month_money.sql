-- Spend, commission, orders and exact half-up mean price per customer-month.
WITH lines AS (
    SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period, p.product_price
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), m AS (
    SELECT customer_id, report_period, SUM(product_price) AS money, COUNT(*) AS n,
           CAST(SUM(product_price) * 100 AS HUGEINT) AS cents
    FROM lines GROUP BY ALL
)
SELECT customer_id, report_period, CAST(money AS DECIMAL(15,2)) AS customer_money,
       CAST(ROUND(money * 0.1) AS BIGINT) AS platform_money, CAST(n AS BIGINT) AS count_order,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price_order
FROM m
