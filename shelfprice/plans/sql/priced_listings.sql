SELECT
    typed.*, raw.* EXCLUDE (row_seq, precio_lista_crc, precio_oferta_crc, presentacion_ml),
    round_even(precio_final_crc / nullif(typed.presentacion_ml, 0) * 750 * 100, 0) / 100
        AS unit_price,
    CASE
        WHEN unit_price > 0 AND unit_price <= 5000 THEN 'económico'
        WHEN unit_price > 5000 AND unit_price <= 10000 THEN 'medio'
        WHEN unit_price > 10000 AND unit_price <= 15000 THEN 'premium'
        WHEN unit_price > 15000 AND unit_price <= 999999 THEN 'super premium'
    END AS segment
FROM typed_listings AS typed
JOIN raw_listings AS raw USING (row_seq)
WHERE producto IS NOT NULL AND precio_final_crc > 0 AND typed.presentacion_ml IS NOT NULL
