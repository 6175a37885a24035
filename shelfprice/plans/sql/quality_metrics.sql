SELECT
    (SELECT count(*) FROM raw_listings) AS filas_raw,
    count(*) AS filas_clean,
    (SELECT count(*) FROM typed_listings WHERE precio_final_crc IS NULL)
        AS faltantes_precio_final_raw,
    count(DISTINCT retailer) AS retailers,
    count(DISTINCT categoria) AS categorias,
    min(precio_equivalente_750ml_crc) AS precio_min_750ml,
    round_even(avg(round(precio_equivalente_750ml_crc * 100)), 0) / 100 AS precio_promedio_750ml,
    round_even(median(precio_equivalente_750ml_crc) * 100, 0) / 100 AS precio_mediana_750ml,
    max(precio_equivalente_750ml_crc) AS precio_max_750ml
FROM clean_listings
