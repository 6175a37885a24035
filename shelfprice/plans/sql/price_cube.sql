SELECT
    retailer, category, date_trunc('month', price_day)::DATE AS month_start,
    count(*) AS observations, count(DISTINCT product) AS products,
    avg(unit_price) AS mean_unit_price, min(unit_price) AS min_unit_price,
    max(unit_price) AS max_unit_price
FROM daily_prices
GROUP BY CUBE (retailer, category, month_start)
HAVING count(*) > 0
