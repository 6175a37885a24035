WITH points AS (
    SELECT
        retailer, product, price_day, ln(unit_price) AS y,
        price_day - max(price_day) OVER (PARTITION BY retailer, product) AS x
    FROM daily_prices
)
SELECT
    retailer, product, count(*) AS observations, max(price_day) AS last_day,
    exp(30 * regr_slope(y, x)) AS growth_30_days, exp(regr_intercept(y, x)) AS trend_unit_price
FROM points
GROUP BY retailer, product
HAVING count(*) >= 5
