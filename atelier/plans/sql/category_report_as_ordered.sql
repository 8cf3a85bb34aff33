WITH lines AS (
    SELECT f.*, p.product_type, COALESCE(p.product_price, 0) AS price, strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_product p USING (product_id)
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
), dated AS (
    SELECT *,
        (SELECT struct_pack(t := h.product_type) FROM product_type_history h
         WHERE h.product_id = lines.product_id
         ORDER BY h.load_dttm::DATE <= lines.order_created_date DESC,
             CASE WHEN h.load_dttm::DATE <= lines.order_created_date THEN h.load_dttm END DESC,
             CASE WHEN h.load_dttm::DATE <= lines.order_created_date THEN h.change_id END DESC,
             h.load_dttm, h.change_id
         LIMIT 1) AS then_type
    FROM lines
), named AS (
    SELECT *, CASE WHEN then_type IS NULL THEN product_type ELSE then_type.t END AS category FROM dated
)
SELECT report_period, category, COUNT(*) AS orders, SUM(price) AS money,
    COUNT(*) FILTER (WHERE category IS DISTINCT FROM product_type) AS reclassified
FROM named
GROUP BY report_period, category
