WITH pages_listed AS (
    SELECT
        catalog_pos, retailer, generate_subscripts(categories, 1)::INT AS category_pos,
        unnest(categories) AS page
    FROM retailer_catalog
    WHERE NOT has_enabled OR enabled
)
SELECT
    catalog_pos, category_pos,
    row_number() OVER (ORDER BY catalog_pos, category_pos) AS source_seq,
    retailer, page.name AS categoria, page.url AS url
FROM pages_listed
