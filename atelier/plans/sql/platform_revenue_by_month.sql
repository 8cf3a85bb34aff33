-- Marketplace totals per month; commission summed from per-customer-month rounding.
WITH lines AS (
    SELECT f.customer_id, f.craftsman_id, p.product_price, strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), cm AS (
    SELECT report_period, customer_id, ROUND(SUM(product_price) * 0.1) AS pm FROM lines GROUP BY ALL
)
SELECT l.report_period, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(product_price) AS DECIMAL(18,2)) AS gross,
       CAST((SELECT SUM(pm) FROM cm WHERE cm.report_period = l.report_period) AS BIGINT) AS commission,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT craftsman_id) AS BIGINT) AS craftsmen
FROM lines l GROUP BY l.report_period
