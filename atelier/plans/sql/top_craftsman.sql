-- Each customer's craftsman with most lines; ties to the smallest id, as text.
WITH counts AS (
    SELECT f.customer_id, f.craftsman_id, COUNT(*) AS n
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id) AS rk FROM counts
)
SELECT customer_id, CAST(craftsman_id AS VARCHAR) AS top_craftsman_id, CAST(n AS BIGINT) AS orders
FROM ranked WHERE rk = 1
