-- Orders since 2026-06-24 00:00 UTC (seven days before 2026-07-01) by weekday.
SELECT user_id, platform,
       CAST(EXTRACT(dow FROM timezone('UTC', order_date)) AS INTEGER) AS day_of_week,
       (['日','月','火','水','木','金','土'])[CAST(EXTRACT(dow FROM timezone('UTC', order_date)) AS INTEGER) + 1] AS day_name,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM store_orders
WHERE order_date >= TIMESTAMPTZ '2026-06-24 00:00:00+00'
GROUP BY 1, 2, 3, 4
ORDER BY day_of_week
