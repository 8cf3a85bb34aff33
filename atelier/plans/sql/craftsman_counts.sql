-- Lines and money per customer and craftsman over all months.
SELECT f.customer_id, f.craftsman_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(p.product_price) AS DECIMAL(15,2)) AS money
FROM f_order f
JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_product p ON p.product_id = f.product_id
GROUP BY ALL
