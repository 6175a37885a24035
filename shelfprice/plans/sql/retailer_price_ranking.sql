SELECT
    retailer, count(*) AS listings,
    avg(round(precio_equivalente_750ml_crc * 100)) / 100 AS mean_unit_price,
    row_number() OVER (ORDER BY mean_unit_price NULLS LAST, retailer) AS price_rank
FROM clean_listings
WHERE retailer IS NOT NULL
GROUP BY retailer
