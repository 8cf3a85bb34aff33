WITH customers AS (
    SELECT f.customer_id, MAX(f.order_created_date) AS last_order, COUNT(*) AS orders,
        SUM(COALESCE(p.product_price, 0)) AS money
    FROM f_order f
    JOIN d_product p USING (product_id)
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
    GROUP BY f.customer_id
), ranked AS (
    -- RANK counts the rows before the first equal one.
    SELECT *, COUNT(*) OVER () AS n,
        RANK() OVER (ORDER BY last_order) - 1 AS earlier,
        RANK() OVER (ORDER BY orders) - 1 AS fewer,
        RANK() OVER (ORDER BY money) - 1 AS less
    FROM customers
)
SELECT customer_id, last_order, orders, money,
    1 + 5 * earlier // n AS recency, 1 + 5 * fewer // n AS frequency, 1 + 5 * less // n AS monetary
FROM ranked
