WITH styles AS (
    SELECT
        retailer, product AS name, unit_price,
        nullif(regexp_extract(
            strip_accents(COLUMNS(['product', 'category'])),
            '(?:^|[^a-z])(tinto|blanco|rosado|espumoso)(?:[^a-z]|$)', 1
        ), '')
    FROM daily_prices
)
SELECT
    retailer, coalesce(product, category, 'otro') AS wine_style, count(*) AS observations,
    count(DISTINCT name) AS products, avg(unit_price) AS mean_unit_price,
    count(*) FILTER (product != category) AS misfiled
FROM styles
GROUP BY ALL
