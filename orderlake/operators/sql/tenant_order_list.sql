-- Order listing over the orders, customers and items the busiest seller may see.
WITH o AS (SELECT * FROM store_orders WHERE user_id IS NULL OR user_id = (SELECT user_id FROM store_orders WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1)),
c AS (SELECT * FROM store_customers WHERE user_id IS NULL OR user_id = (SELECT user_id FROM store_orders WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1)),
i AS (SELECT * FROM store_order_items it WHERE EXISTS (SELECT 1 FROM o WHERE o.id = it.order_id))
SELECT o.id AS order_id, o.order_number, o.order_date, o.platform, c.name AS customer_name,
       i.product_name, i.quantity, i.unit, o.total_amount, o.status, o.user_id
FROM o LEFT JOIN c ON o.customer_id = c.id LEFT JOIN i ON o.id = i.order_id
ORDER BY o.order_date DESC, o.id
