-- Orders unlinked from the customers that requests delete.
WITH req AS (SELECT target_id, viewer FROM delete_requests WHERE lower(target_table) = 'customers'),
gone AS (
  SELECT DISTINCT c.id FROM store_customers c JOIN req ON c.id = req.target_id
   AND (c.user_id IS NULL OR c.user_id = req.viewer))
SELECT o.id, o.customer_id AS deleted_customer_id, TIMESTAMPTZ '2027-02-01 00:00:00+00' AS updated_at
FROM store_orders o WHERE o.customer_id IN (SELECT id FROM gone)
