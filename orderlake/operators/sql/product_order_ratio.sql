-- Per tenant, platform and product: orders containing it, quantity, amount and share.
WITH p AS (
  SELECT o.user_id, o.platform, i.product_name, COUNT(DISTINCT o.id) AS n,
         SUM(i.quantity) AS q, SUM(i.subtotal) AS a
  FROM store_orders o JOIN store_order_items i ON o.id = i.order_id
  GROUP BY 1, 2, 3),
d AS (SELECT user_id, platform, COUNT(DISTINCT id) AS d FROM store_orders GROUP BY 1, 2)
SELECT p.user_id, p.platform, p.product_name, CAST(p.n AS BIGINT) AS order_count,
       CAST(p.q AS DECIMAL(20,2)) AS total_quantity, CAST(p.a AS DECIMAL(20,2)) AS total_amount,
       CAST(((p.n * 20000 + d.d) // (2 * d.d)) * 0.01 AS DECIMAL(5,2)) AS percentage
FROM p LEFT JOIN d ON p.user_id = d.user_id AND p.platform = d.platform
