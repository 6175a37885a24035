SELECT retailer, precio_equivalente_750ml_crc AS unit_price
FROM clean_listings
WHERE retailer IS NOT NULL AND precio_equivalente_750ml_crc > 0
