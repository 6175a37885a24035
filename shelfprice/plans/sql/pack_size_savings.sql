WITH stems AS (
    SELECT
        *,
        trim(product, ' -|,.;:') AS name,
        regexp_replace(
            name, '[0-9]+ ?unidades ?/ ?[0-9]+([.,][0-9]+)? ?(ml|l)([^\pL\pN_].*)?$', ''
        ) AS before_pack,
        regexp_replace(
            name, '[0-9]+([.,][0-9]+)? ?(ml|l|litro|litros)([^\pL\pN_].*)?$', ''
        ) AS before_size,
        trim(if(before_pack != name, before_pack, before_size), ' -|,.;:') AS stem
    FROM daily_prices
), ratios AS (
    SELECT
        retailer, ml,
        unit_price / min(unit_price) FILTER (ml = 750)
            OVER (PARTITION BY retailer, price_day, stem) AS ratio
    FROM stems
    WHERE stem != ''
)
SELECT
    retailer, ml, count(*) AS comparisons, count(*) FILTER (ratio < 1) AS cheaper,
    median(ratio) AS median_ratio
FROM ratios
WHERE ml != 750 AND ratio IS NOT NULL
GROUP BY ALL
