-- Facts whose craftsman, customer or product row is missing.
WITH m AS (
    SELECT f.order_id,
           concat_ws(',',
               CASE WHEN NOT EXISTS (SELECT 1 FROM d_craftsman k WHERE k.craftsman_id = f.craftsman_id) THEN 'craftsman' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM d_customer c WHERE c.customer_id = f.customer_id) THEN 'customer' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM d_product p WHERE p.product_id = f.product_id) THEN 'product' END
           ) AS missing
    FROM f_order f
)
SELECT order_id, missing FROM m WHERE missing <> ''
