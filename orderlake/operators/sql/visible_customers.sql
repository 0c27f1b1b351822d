-- Customers the busiest tenant may see: its own and shared ones.
SELECT * FROM store_customers
WHERE user_id IS NULL OR user_id = (
  SELECT user_id FROM store_orders WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1)
