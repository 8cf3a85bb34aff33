WITH lines AS (
    SELECT f.*, p.product_type, COALESCE(p.product_price, 0) AS price, strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_product p USING (product_id)
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
), spent AS (
    SELECT customer_id, report_period, product_type, SUM(price) AS money
    FROM lines GROUP BY ALL
), shared AS (
    SELECT *, SUM(money) OVER (PARTITION BY customer_id, report_period) AS total FROM spent
)
SELECT report_period, product_type, SUM(money) AS money,
    SUM(CASE WHEN total = 0 THEN 0 ELSE ROUND(total * 0.1) * money::DOUBLE / total::DOUBLE END)::DOUBLE AS commission
FROM shared
GROUP BY report_period, product_type
