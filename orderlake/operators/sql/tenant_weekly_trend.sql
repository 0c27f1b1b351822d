-- Weekday trend over the orders the busiest seller may see.
SELECT user_id, platform,
       CAST(EXTRACT(dow FROM timezone('UTC', order_date)) AS INTEGER) AS day_of_week,
       (['日','月','火','水','木','金','土'])[CAST(EXTRACT(dow FROM timezone('UTC', order_date)) AS INTEGER) + 1] AS day_name,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM store_orders
WHERE order_date >= TIMESTAMPTZ '2026-06-24 00:00:00+00' AND (user_id IS NULL OR user_id = (SELECT user_id FROM store_orders WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1))
GROUP BY 1, 2, 3, 4
ORDER BY day_of_week
