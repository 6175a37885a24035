SELECT
    retailer, date_trunc('month', price_day)::DATE AS month_start, count(*) AS comparisons,
    100 * geomean(unit_price / median_unit_price) AS price_index,
    count(*) FILTER (unit_price = min_unit_price) AS times_cheapest
FROM daily_prices
JOIN product_price_spread USING (product, price_day)
GROUP BY ALL
