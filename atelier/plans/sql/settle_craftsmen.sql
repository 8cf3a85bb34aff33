WITH lines AS (
    SELECT f.craftsman_id, strftime(f.order_created_date, '%Y-%m') AS report_period, COALESCE(p.product_price, 0) AS price,
        CASE WHEN f.load_dttm = date_trunc('month', f.load_dttm) THEN f.load_dttm::DATE
             ELSE (date_trunc('month', f.load_dttm) + INTERVAL 1 MONTH)::DATE END AS run_date
    FROM f_order f
    JOIN d_product p USING (product_id)
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
), settled AS (
    SELECT craftsman_id, run_date, report_period, COUNT(*) AS orders, SUM(price) AS money FROM lines GROUP BY ALL
), so_far AS (
    SELECT *, ROUND(SUM(money) OVER (PARTITION BY craftsman_id, report_period ORDER BY run_date) * 0.1)::BIGINT AS taken
    FROM settled
), parts AS (
    SELECT *, taken - COALESCE(LAG(taken) OVER (PARTITION BY craftsman_id, report_period ORDER BY run_date), 0) AS platform_money
    FROM so_far
)
SELECT craftsman_id, run_date, report_period, orders, money, platform_money, money - platform_money AS payout,
    report_period < strftime(run_date - INTERVAL 1 MONTH, '%Y-%m') AS late
FROM parts
