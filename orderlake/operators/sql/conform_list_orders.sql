-- Landed list rows in the stored orders' shape; rows whose total is not a number are dropped.
WITH r AS (
  SELECT *,
    regexp_replace(translate(total, '０１２３４５６７８９，', '0123456789,'), '[¥￥円, 　]', '', 'g') AS bare,
    trim(customer_name, ' 　') AS name
  FROM list_rows),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN round(TRY_CAST(bare AS DECIMAL(38,6)), 2) END AS amount
  FROM r)
SELECT order_id AS id, order_id AS order_number, platform, user_id, job_id,
       CASE WHEN name IS NULL OR name IN ('', '取得不可') THEN NULL
            ELSE sha256(coalesce(user_id, '') || '|' || platform || '|' || name) END AS customer_id,
       name AS customer_name,
       coalesce(
         CASE WHEN regexp_full_match(order_date, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
              THEN timezone('UTC', TRY_CAST(replace(order_date, '/', '-') AS TIMESTAMP)) END,
         captured_at) AS order_date,
       status,
       CAST(amount AS DECIMAL(10,2)) AS total_amount
FROM v
WHERE amount IS NOT NULL AND abs(amount) < 100000000
