SELECT
    retailer_normalizado AS retailer, producto_normalizado AS product, listed_on AS price_day,
    row_seq, coalesce(nullif(categoria_normalizada, ''), 'sin categoria') AS category,
    precio_final_crc AS price, precio_lista_crc AS list_price, presentacion_ml AS ml, unit_price,
    segment, coalesce(precio_final_crc < precio_lista_crc, false) AS on_offer, loaded_at
FROM priced_listings
WHERE listed_on IS NOT NULL AND retailer_normalizado != '' AND producto_normalizado != ''
    AND segment IS NOT NULL
