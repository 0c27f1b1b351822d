-- Per job: pages, login and two-factor redirects, list pages and empty pages.
WITH c AS (
  SELECT DISTINCT capture_id, job_id,
         contains(lower(url), 'login') AS l, contains(lower(url), 'two_factor') AS t,
         contains(url, '/orders/') AND NOT contains(url, '/order/') AS li,
         html IS NULL OR NOT regexp_matches(html, '[^\s]') AS e
  FROM captures)
SELECT job_id, CAST(COUNT(*) AS BIGINT) AS pages,
       CAST(COUNT(*) FILTER (WHERE l) AS BIGINT) AS login_pages,
       CAST(COUNT(*) FILTER (WHERE t) AS BIGINT) AS two_factor_pages,
       CAST(COUNT(*) FILTER (WHERE li AND NOT l) AS BIGINT) AS list_pages,
       CAST(COUNT(*) FILTER (WHERE e) AS BIGINT) AS empty_pages
FROM c GROUP BY job_id
