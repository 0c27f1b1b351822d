-- Items whose parent order the busiest tenant may see.
SELECT * FROM store_order_items i
WHERE EXISTS (
  SELECT 1 FROM store_orders o WHERE o.id = i.order_id AND (o.user_id IS NULL OR o.user_id = (
    SELECT user_id FROM store_orders WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1)))
