-- Monthly lines and spend per exact product type, with the type's previous month.
WITH lines AS (
    SELECT p.product_type, p.product_price, strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), m AS (
    SELECT product_type, report_period, COUNT(*) AS orders, SUM(product_price) AS money FROM lines GROUP BY ALL
)
SELECT product_type, report_period, CAST(orders AS BIGINT) AS orders, CAST(money AS DECIMAL(18,2)) AS money,
       LAG(report_period) OVER w AS previous_period,
       CAST(LAG(money) OVER w AS DECIMAL(18,2)) AS previous_money,
       CASE WHEN LAG(money) OVER w > 0
            THEN CAST((money - LAG(money) OVER w) AS DOUBLE) / CAST(LAG(money) OVER w AS DOUBLE) END AS growth
FROM m
WINDOW w AS (PARTITION BY product_type ORDER BY report_period)
