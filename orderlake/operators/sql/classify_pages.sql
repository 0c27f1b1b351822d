-- URL flags per distinct capture.
SELECT DISTINCT capture_id, url,
       contains(lower(url), 'login') AS is_login,
       contains(lower(url), 'two_factor') AS is_two_factor,
       contains(lower(url), 'shop_admin') OR contains(lower(url), '/dashboard') AS is_admin,
       contains(url, '/orders/') AND NOT contains(url, '/order/') AS is_order_list
FROM captures
