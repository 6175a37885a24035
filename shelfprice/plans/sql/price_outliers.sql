SELECT
    row_seq, producto_normalizado AS product, precio_equivalente_750ml_crc AS unit_price,
    median(unit_price) OVER (PARTITION BY product) AS median_unit_price,
    count(*) OVER (PARTITION BY product) AS peers,
    CASE
        WHEN unit_price > 3 * median_unit_price THEN 'high'
        WHEN unit_price * 3 < median_unit_price THEN 'low'
    END AS direction
FROM clean_listings
WHERE unit_price > 0 AND product != ''
QUALIFY peers >= 5 AND direction IS NOT NULL
