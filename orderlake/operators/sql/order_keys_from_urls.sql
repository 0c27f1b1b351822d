-- Order key after the first /orders/order/ of the requested URL, else of the final URL.
WITH c AS (SELECT DISTINCT capture_id, target_url, url FROM captures),
k AS (
  SELECT capture_id,
         nullif(regexp_extract(target_url, '(?i)^.*?/orders/order/([A-Za-z0-9]*)', 1), '') AS k1,
         nullif(regexp_extract(url, '(?i)^.*?/orders/order/([A-Za-z0-9]*)', 1), '') AS k2
  FROM c)
SELECT capture_id, coalesce(k1, k2) AS order_key,
       'https://admin.base-shop.example/api/orders/' || coalesce(k1, k2) AS api_url
FROM k
