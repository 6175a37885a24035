SELECT row_seq, price
FROM raw_listings
LEFT JOIN price_texts ON text = precio_lista_crc
