-- One row per order and matching customer and item, newest first.
SELECT o.id AS order_id, o.order_number, o.order_date, o.platform, c.name AS customer_name,
       i.product_name, i.quantity, i.unit, o.total_amount, o.status, o.user_id
FROM store_orders o
LEFT JOIN store_customers c ON o.customer_id = c.id
LEFT JOIN store_order_items i ON o.id = i.order_id
ORDER BY o.order_date DESC, o.id
