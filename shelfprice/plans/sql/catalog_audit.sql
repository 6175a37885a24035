WITH listed AS (
    SELECT unnest(categories).url AS url, NOT has_enabled OR coalesce(enabled, false) AS is_on
    FROM retailer_catalog
), listings AS (
    SELECT url, count(*) FILTER (is_on) AS active, count(*) FILTER (NOT is_on) AS inactive
    FROM listed WHERE url IS NOT NULL GROUP BY url
), fetches AS (
    SELECT url, count(DISTINCT capture_id) AS fetched FROM page_captures GROUP BY url
)
SELECT
    url,
    coalesce(active, 0) AS enabled_listings,
    coalesce(inactive, 0) AS disabled_listings,
    coalesce(fetched, 0) AS captures,
    CASE
        WHEN active IS NULL THEN 'unknown'
        WHEN active = 0 THEN if(captures > 0, 'disabled_but_captured', 'disabled')
        WHEN captures = 0 THEN 'never_captured'
        WHEN active > 1 THEN 'listed_twice'
        ELSE 'ok'
    END AS finding
FROM listings
FULL JOIN fetches USING (url)
