WITH discounts AS (
    SELECT
        daily.*,
        CASE WHEN on_offer THEN (100 * (list_price - price)) / list_price END AS discount,
        try_cast(regexp_extract(
            descuento_pct,
            '^[\s\x0b]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\x0b]*$', 1
        ) AS DOUBLE) AS stated
    FROM daily_prices AS daily
    JOIN raw_listings USING (row_seq)
)
SELECT
    retailer, category, date_trunc('month', price_day)::DATE AS month_start,
    count(*) AS observations, count(discount) AS offers, avg(discount) AS mean_discount,
    max(discount) AS max_discount,
    count(discount) FILTER (stated IS NULL OR abs(stated - discount) > 1) AS misstated
FROM discounts
GROUP BY ALL
