SELECT
    *,
    lag(price_day) OVER timeline AS previous_day,
    lag(price) OVER timeline AS previous_price,
    lead(price) OVER timeline AS next_price
FROM daily_prices
WINDOW timeline AS (PARTITION BY retailer, product ORDER BY price_day)
