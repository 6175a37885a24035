SELECT
    product, price_day, count(*) AS retailers, min(unit_price) AS min_unit_price,
    median(unit_price) AS median_unit_price, max(unit_price) AS max_unit_price,
    first(retailer ORDER BY unit_price, retailer) AS cheapest_retailer,
    max(unit_price) / min(unit_price) AS price_ratio
FROM daily_prices
GROUP BY product, price_day
HAVING count(*) >= 2
