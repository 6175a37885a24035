SELECT
    category, price_day,
    (row_number() OVER (PARTITION BY category, price_day ORDER BY unit_price, row_seq))::INT
        AS price_rank,
    retailer, product, price, unit_price
FROM daily_prices
QUALIFY price_rank <= 10
