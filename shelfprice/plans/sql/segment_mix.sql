SELECT
    retailer_normalizado AS retailer,
    count(*) AS listings,
    count(*) FILTER (segmento_precio = 'económico') AS economico,
    count(*) FILTER (segmento_precio = 'medio') AS medio,
    count(*) FILTER (segmento_precio = 'premium') AS premium,
    count(*) FILTER (segmento_precio = 'super premium') AS super_premium,
    count(*) FILTER (segmento_precio IS NULL) AS unsegmented,
    (premium + super_premium) / nullif(count(segmento_precio), 0) AS premium_share
FROM clean_listings
WHERE retailer_normalizado != ''
GROUP BY retailer_normalizado
