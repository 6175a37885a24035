WITH cells AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name, value) AS copies
    FROM raw_listings
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, loaded_at))))
)
SELECT
    column_name,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (regexp_full_match(value, '[\s\p{Z}\x0b\x1c-\x1f\x85]*')) AS blank_values,
    count(*) FILTER (
        regexp_full_match(
            value, '[\s\x0b]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0b]*'
        )
        AND isfinite(try_cast(value AS DOUBLE))
    ) AS numeric_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(copies) FILTER (value IS NOT NULL) AS top_count
FROM cells
GROUP BY ALL
