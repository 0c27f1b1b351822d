-- Captures once per capture_id with a flag for pages holding any non-blank text.
SELECT DISTINCT *, coalesce(regexp_matches(html, '[^\s]'), false) AS has_html FROM captures
