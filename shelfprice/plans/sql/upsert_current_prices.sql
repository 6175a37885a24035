SELECT
    retailer, product, min(price_day) AS first_day, max(price_day) AS last_day,
    arg_max(row_seq, price_day) AS row_seq, arg_max(price, price_day) AS price,
    arg_max(unit_price, price_day) AS unit_price
FROM daily_prices
GROUP BY retailer, product
