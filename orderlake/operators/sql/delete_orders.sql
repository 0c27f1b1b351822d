-- Items removed with the orders that requests delete.
WITH req AS (SELECT target_id, viewer FROM delete_requests WHERE lower(target_table) = 'orders'),
gone AS (
  SELECT DISTINCT o.id FROM store_orders o JOIN req ON o.id = req.target_id
   AND (o.user_id IS NULL OR o.user_id = req.viewer)),
kept AS (
  SELECT o.id FROM store_orders o
  WHERE NOT EXISTS (SELECT 1 FROM req WHERE o.id = req.target_id AND (o.user_id IS NULL OR o.user_id = req.viewer)))
SELECT i.id, i.order_id FROM store_order_items i
WHERE i.order_id IN (SELECT id FROM gone) AND i.order_id NOT IN (SELECT id FROM kept)
