-- Sales summary per tenant and platform; order totals counted once per item line.
SELECT o.user_id, o.platform,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(COALESCE(SUM(i.quantity), 0) AS DECIMAL(20,2)) AS total_quantity_kg,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS total_customers
FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.id
GROUP BY o.user_id, o.platform
