SELECT DISTINCT
    catalog_pos, category_pos, capture_id, captured_on,
    if(contains(lower(url), 'clubmayor.example'), 'rendered', 'static') AS route,
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status >= 400 THEN 'http_error'
        WHEN coalesce(if(route = 'rendered', rendered_text, html), '') = '' THEN 'no_body'
        ELSE 'ok'
    END AS outcome
FROM source_catalog
JOIN page_captures USING (url)
