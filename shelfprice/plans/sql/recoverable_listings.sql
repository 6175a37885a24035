WITH repairs AS (
    SELECT
        row_seq, retailer, producto,
        concat_ws(
            ',',
            if(typed.precio_final_crc IS NULL, 'price', NULL),
            if(typed.presentacion_ml IS NULL, 'ml', NULL)
        ) AS repaired,
        coalesce(typed.precio_final_crc, offer.price, listed.price) AS precio_final_crc,
        coalesce(typed.presentacion_ml, ml) AS presentacion_ml
    FROM raw_listings AS raw
    JOIN typed_listings AS typed USING (row_seq)
    JOIN parse_volumes USING (row_seq)
    LEFT JOIN price_texts AS offer ON offer.text = raw.precio_oferta_crc
    LEFT JOIN price_texts AS listed ON listed.text = raw.precio_lista_crc
)
SELECT
    *,
    round_even(precio_final_crc / nullif(presentacion_ml, 0) * 750 * 100, 0) / 100
        AS precio_equivalente_750ml_crc,
    CASE
        WHEN precio_equivalente_750ml_crc <= 5000 THEN 'económico'
        WHEN precio_equivalente_750ml_crc <= 10000 THEN 'medio'
        WHEN precio_equivalente_750ml_crc <= 15000 THEN 'premium'
        ELSE 'super premium'
    END AS segmento_precio
FROM repairs
WHERE repaired != '' AND precio_equivalente_750ml_crc BETWEEN 0.01 AND 999999
