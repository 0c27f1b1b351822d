-- Sales summary over the orders and items the busiest seller may see.
WITH o AS (SELECT * FROM store_orders WHERE user_id IS NULL OR user_id = (SELECT user_id FROM store_orders WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1)),
i AS (SELECT * FROM store_order_items it WHERE EXISTS (SELECT 1 FROM o WHERE o.id = it.order_id))
SELECT o.user_id, o.platform,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(COALESCE(SUM(i.quantity), 0) AS DECIMAL(20,2)) AS total_quantity_kg,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS total_customers
FROM o LEFT JOIN i ON i.order_id = o.id
GROUP BY o.user_id, o.platform
