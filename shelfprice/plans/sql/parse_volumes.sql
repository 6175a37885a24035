WITH sizes AS (
    SELECT
        row_seq,
        trim(regexp_replace(producto, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' -|,.;:')
            AS tidy_name,
        regexp_extract(
            replace(tidy_name, ',', '.'),
            '(?i)([0-9]+) ?unidades ?/ ?([0-9]+(?:\.[0-9]+)?) ?(ml|l)(?:[^\pL\pN_]|$)',
            ['bottles', 'quantity', 'unit']
        ) AS pack,
        regexp_extract(
            replace(tidy_name, ',', '.'),
            '([0-9]+(?:\.[0-9]+)?) ?(ml|mL|ML|l|L|litro|litros)(?:[^\pL\pN_]|$)',
            ['quantity', 'unit']
        ) AS single
    FROM raw_listings
    WHERE producto IS NOT NULL
)
SELECT
    row_seq,
    tidy_name,
    coalesce(
        try_cast(pack.bottles AS DOUBLE)
            * (try_cast(pack.quantity AS DOUBLE) * if(lower(pack.unit) = 'ml', 1, 1000)),
        try_cast(single.quantity AS DOUBLE) * if(lower(single.unit) = 'ml', 1, 1000),
        750
    ) AS ml,
    abs(presentacion_ml - ml) > 0.001 AS disagrees
FROM sizes
JOIN typed_listings USING (row_seq)
