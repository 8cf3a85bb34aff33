-- Cohorts by first month: active members, their lines and money per later month.
WITH lines AS (
    SELECT f.customer_id, p.product_price, strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), firsts AS (
    SELECT customer_id, MIN(report_period) AS cohort FROM lines GROUP BY 1
)
SELECT cohort, report_period,
       CAST((CAST(substr(report_period, 1, 4) AS INTEGER) * 12 + CAST(substr(report_period, 6, 2) AS INTEGER))
          - (CAST(substr(cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort, 6, 2) AS INTEGER)) AS INTEGER) AS months_since,
       CAST(COUNT(DISTINCT l.customer_id) AS BIGINT) AS customers, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(product_price) AS DECIMAL(18,2)) AS money
FROM lines l JOIN firsts USING (customer_id)
GROUP BY cohort, report_period
