-- The ten craftsmen with most lines, ties to the smaller id.
WITH lines AS (
    SELECT f.craftsman_id, f.customer_id, p.product_price
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), per AS (
    SELECT craftsman_id, COUNT(*) AS orders, SUM(product_price) AS money, COUNT(DISTINCT customer_id) AS customers
    FROM lines GROUP BY 1
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY orders DESC, craftsman_id) AS rk FROM per
)
SELECT CAST(rk AS INTEGER) AS rank, r.craftsman_id, k.craftsman_name, CAST(orders AS BIGINT) AS orders,
       CAST(money AS DECIMAL(18,2)) AS money, CAST(customers AS BIGINT) AS customers
FROM ranked r JOIN d_craftsman k USING (craftsman_id) WHERE rk <= 10
