WITH to_ship AS (
  SELECT id, user_id FROM store_orders GROUP BY id, user_id
  HAVING count(*) FILTER (status IN ('入金待ち', '対応済', '処理済', 'キャンセル')) = 0
)
SELECT o.user_id, i.product_name, i.unit, count(DISTINCT i.order_id) AS orders,
       CAST(sum(i.quantity) AS DECIMAL(20, 2)) AS quantity
FROM store_order_items i JOIN to_ship o ON i.order_id = o.id
GROUP BY o.user_id, i.product_name, i.unit
