-- Fact keys shared by several orders.
SELECT product_id, craftsman_id, customer_id, order_created_date, CAST(COUNT(*) AS BIGINT) AS orders,
       list_sort(list(order_id)) AS order_ids
FROM f_order GROUP BY ALL HAVING COUNT(*) > 1
