-- Sales summary with each stored order row's total counted once.
WITH j AS (
  SELECT o.user_id, o.platform,
         CAST(COUNT(DISTINCT o.id) AS BIGINT) AS total_orders,
         CAST(COALESCE(SUM(i.quantity), 0) AS DECIMAL(20,2)) AS total_quantity_kg,
         CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS total_customers
  FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.id
  GROUP BY o.user_id, o.platform),
s AS (
  SELECT user_id, platform, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_sales
  FROM store_orders GROUP BY user_id, platform)
SELECT j.user_id, j.platform, j.total_orders, s.total_sales, j.total_quantity_kg, j.total_customers
FROM j JOIN s ON j.user_id IS NOT DISTINCT FROM s.user_id AND j.platform IS NOT DISTINCT FROM s.platform
