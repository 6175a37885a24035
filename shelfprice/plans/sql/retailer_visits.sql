SELECT
    retailer, price_day, count(*) AS products,
    lag(price_day) OVER (PARTITION BY retailer ORDER BY price_day) AS previous_visit
FROM daily_prices
GROUP BY retailer, price_day
