WITH clean AS (
    SELECT * FROM priced_listings
    QUALIFY row_seq = min(row_seq) OVER (
        PARTITION BY listed_on, retailer_normalizado, producto_normalizado, precio_final_crc
    )
)
SELECT
    typed.listed_on,
    count(*) AS filas_raw,
    count(clean.row_seq) AS filas_clean,
    count(*) FILTER (typed.precio_final_crc IS NULL) AS faltantes_precio_final_raw,
    count(DISTINCT retailer) AS retailers,
    count(DISTINCT categoria) AS categorias,
    min(unit_price) AS precio_min_750ml,
    avg(unit_price) AS precio_promedio_750ml,
    median(unit_price) AS precio_mediana_750ml,
    max(unit_price) AS precio_max_750ml
FROM typed_listings AS typed
LEFT JOIN clean ON clean.row_seq = typed.row_seq
WHERE typed.listed_on IS NOT NULL
GROUP BY ALL
