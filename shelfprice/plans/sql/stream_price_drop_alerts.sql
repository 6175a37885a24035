SELECT
    retailer, product, price_day, previous_day, previous_price, price,
    1 - price / previous_price AS drop_share
FROM price_steps
WHERE 5 * price <= 4 * previous_price
