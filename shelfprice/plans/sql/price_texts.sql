WITH texts AS (
    SELECT DISTINCT unnest([precio_lista_crc, precio_oferta_crc]) AS text FROM raw_listings
), amounts AS (
    SELECT
        text,
        regexp_replace(text, '[^0-9.,]', '', 'g') AS amount,
        regexp_replace(amount, '[0-9]', '', 'g') AS marks,
        length(regexp_extract(amount, '[0-9]*$')) AS last_digits,
        CASE
            WHEN contains(marks, '.') AND contains(marks, ',') THEN right(marks, 1)
            WHEN last_digits != 3 AND NOT contains(marks, '..') THEN right(marks, 1)
        END AS decimal_mark
    FROM texts
)
SELECT
    text,
    try_cast(CASE decimal_mark
        WHEN '.' THEN replace(amount, ',', '')
        WHEN ',' THEN replace(replace(amount, '.', ''), ',', '.')
        ELSE replace(replace(amount, '.', ''), ',', '')
    END AS DOUBLE) AS price
FROM amounts
