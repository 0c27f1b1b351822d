-- Requested runs validated and resolved to platform and kind.
WITH r AS (
  SELECT *,
    CASE WHEN route = '/run-rpa' THEN
           CASE WHEN lower(platform) IN ('base','shopify','rakuten','furusato','tabechoku') THEN NULL
                ELSE 'unsupported platform' END
         WHEN route = '/run-generic-rpa' THEN CASE WHEN target_url IS NULL THEN 'missing target_url' END
         WHEN route = '/run-rpa-simple' THEN NULL
         ELSE 'unsupported route' END AS reason
  FROM run_requests)
SELECT job_id,
       CASE WHEN route = '/run-generic-rpa' THEN 'detail' WHEN route IN ('/run-rpa', '/run-rpa-simple') THEN 'list' END AS kind,
       CASE WHEN route = '/run-rpa-simple' THEN 'base' WHEN route = '/run-rpa' THEN lower(platform)
            WHEN route = '/run-generic-rpa' THEN platform END AS platform_code,
       user_id, target_url, reason IS NULL AS accepted, reason
FROM r
