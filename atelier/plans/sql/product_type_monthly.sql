-- Orders, spend and share of the month's lines per exact product type.
WITH lines AS (
    SELECT p.product_type, p.product_price, strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), t AS (
    SELECT report_period, product_type, COUNT(*) AS orders, SUM(product_price) AS money FROM lines GROUP BY ALL
)
SELECT report_period, product_type, CAST(orders AS BIGINT) AS orders, CAST(money AS DECIMAL(18,2)) AS money,
       CAST(orders AS DOUBLE) / SUM(orders) OVER (PARTITION BY report_period) AS share
FROM t
