(
    SELECT 'raw' AS stage, row_seq, retailer, categoria, producto, NULL::DOUBLE AS unit_price
    FROM raw_listings ORDER BY row_seq LIMIT 5
)
UNION ALL
(
    SELECT 'clean', row_seq, retailer, categoria, producto, precio_equivalente_750ml_crc
    FROM clean_listings ORDER BY row_seq LIMIT 5
)
