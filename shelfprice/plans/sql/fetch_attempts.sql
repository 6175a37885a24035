SELECT DISTINCT capture_id, url, captured_on, fetched_at, status IS NULL OR status >= 400 AS failed
FROM page_captures
