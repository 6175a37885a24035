SELECT
    typed.row_seq,
    CASE
        WHEN typed.producto_normalizado IS NULL THEN 'no_product'
        WHEN typed.precio_final_crc IS NULL THEN 'no_price'
        WHEN typed.presentacion_ml IS NULL THEN 'no_volume'
        WHEN typed.precio_final_crc <= 0 THEN 'price_not_positive'
        ELSE 'duplicate'
    END AS reason,
    CASE WHEN reason = 'duplicate' THEN kept.row_seq END AS kept_row_seq
FROM typed_listings AS typed
LEFT JOIN clean_listings AS kept
    ON kept.retailer_normalizado IS NOT DISTINCT FROM typed.retailer_normalizado
    AND kept.producto_normalizado = typed.producto_normalizado
    AND kept.precio_final_crc = typed.precio_final_crc
WHERE typed.row_seq IS DISTINCT FROM kept.row_seq
