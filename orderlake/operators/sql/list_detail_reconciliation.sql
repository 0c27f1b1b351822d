-- Latest list view of each order id against the stored orders.
WITH r AS (
  SELECT *,
    regexp_replace(translate(total, '０１２３４５６７８９，', '0123456789,'), '[¥￥円, 　]', '', 'g') AS bare
  FROM list_rows),
v AS (
  SELECT order_id, platform, user_id, captured_at,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN round(TRY_CAST(bare AS DECIMAL(38,6)), 2) END AS amount
  FROM r),
ok AS (SELECT * FROM v WHERE amount IS NOT NULL AND abs(amount) < 100000000),
latest AS (
  SELECT order_id, arg_max(platform, (captured_at, amount, coalesce(user_id, ''), platform)) AS platform,
         arg_max(user_id, (captured_at, amount, coalesce(user_id, ''), platform)) AS user_id,
         CAST(arg_max(amount, (captured_at, amount, coalesce(user_id, ''), platform)) AS DECIMAL(10,2)) AS list_total
  FROM ok GROUP BY order_id)
SELECT l.order_id, l.platform, l.user_id, l.list_total,
       max(s.total_amount) AS stored_total,
       CASE WHEN count(s.id) = 0 THEN 'missing'
            WHEN bool_or(s.total_amount = l.list_total) THEN 'match'
            ELSE 'total_mismatch' END AS state
FROM latest l LEFT JOIN store_orders s ON s.id = l.order_id
GROUP BY l.order_id, l.platform, l.user_id, l.list_total
