WITH spans AS (
    SELECT f.craftsman_id, f.order_created_date AS day_from,
        LEAST(DATE '2025-01-01', COALESCE(f.order_completion_date,
            CASE WHEN f.order_status IN ('created', 'in progress', 'delivery') THEN DATE '2025-01-01' END)) AS day_to,
        f.order_completion_date IS NULL AND COALESCE(f.order_status, '') NOT IN ('created', 'in progress', 'delivery') AS never
    FROM f_order f
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
      AND f.product_id IN (SELECT product_id FROM d_product)
), days AS (
    SELECT craftsman_id, UNNEST(RANGE(day_from::TIMESTAMP, day_to::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
    FROM spans WHERE NOT never AND day_to > day_from
), levels AS (
    SELECT craftsman_id, day, COUNT(*) AS level FROM days GROUP BY ALL
)
SELECT craftsman_id, strftime(day, '%Y-%m') AS month, MAX(level) AS peak_orders,
    ARG_MIN(day, (-level, day)) AS peak_day, SUM(level)::BIGINT AS order_days,
    SUM(level)::DOUBLE / day(last_day(MIN(day))) AS mean_orders
FROM levels
GROUP BY craftsman_id, strftime(day, '%Y-%m')
