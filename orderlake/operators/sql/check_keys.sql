-- Duplicate primary keys and dangling references in the stored tables.
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, id, 'duplicate_key' AS problem FROM store_customers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'orders', id, 'duplicate_key' FROM store_orders GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'order_items', id, 'duplicate_key' FROM store_order_items GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'orders', o.id, 'missing_customer' FROM store_orders o
    WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_customers c WHERE c.id = o.customer_id)
  UNION ALL SELECT 'order_items', i.id, 'missing_order' FROM store_order_items i
    WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.id = i.order_id))
