WITH read AS (
    SELECT
        row_seq,
        CASE WHEN regexp_full_match(fecha_extraccion, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND fecha_extraccion NOT LIKE '0000%'
            THEN try_cast(fecha_extraccion AS DATE) END AS listed_on,
        lower(trim(regexp_replace(
            COLUMNS(['retailer', 'categoria', 'producto']), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'
        ), ' ')),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS(['precio_lista_crc', 'precio_oferta_crc', 'presentacion_ml']),
            '^[\s\x0b]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\x0b]*$', 1
        ) AS DOUBLE), 'inf'), '-inf')
    FROM raw_listings
)
SELECT
    row_seq, listed_on, retailer AS retailer_normalizado, categoria AS categoria_normalizada,
    producto AS producto_normalizado, precio_lista_crc, precio_oferta_crc,
    coalesce(precio_oferta_crc, precio_lista_crc) AS precio_final_crc, presentacion_ml
FROM read
