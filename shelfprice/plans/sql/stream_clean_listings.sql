SELECT
    row_seq, retailer_normalizado, producto_normalizado, precio_final_crc,
    unit_price AS precio_equivalente_750ml_crc, segment AS segmento_precio,
    count(*) OVER listing AS sightings
FROM priced_listings
WINDOW listing AS (PARTITION BY retailer_normalizado, producto_normalizado, precio_final_crc)
QUALIFY row_seq = min(row_seq) OVER listing
