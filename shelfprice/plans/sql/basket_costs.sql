WITH latest AS (
    SELECT
        retailer, product, arg_max(unit_price, price_day) AS own_price,
        median(own_price) OVER (PARTITION BY product) AS market_price
    FROM daily_prices
    GROUP BY retailer, product
), basket AS (
    SELECT product FROM latest GROUP BY product ORDER BY count(*) DESC, product LIMIT 20
)
SELECT
    retailer, count(*) AS products, sum(own_price) AS cost, sum(market_price) AS market_cost,
    100 * cost / market_cost AS cost_index
FROM latest
JOIN basket USING (product)
GROUP BY retailer
