SELECT catalog_pos, retailer, row_number() OVER (ORDER BY catalog_pos) AS retailer_seq
FROM retailer_catalog
WHERE NOT has_enabled OR enabled
