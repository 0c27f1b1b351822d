-- Lineage per requested run.
SELECT r.job_id, r.route, r.user_id,
       CAST((SELECT COUNT(DISTINCT capture_id) FROM captures c WHERE c.job_id = r.job_id) AS BIGINT) AS captures,
       CAST((SELECT COUNT(DISTINCT capture_id) FROM payloads p WHERE p.job_id = r.job_id) AS BIGINT) AS payloads,
       CAST((SELECT COUNT(DISTINCT id) FROM store_orders o WHERE o.job_id = r.job_id) AS BIGINT) AS orders
FROM run_requests r
