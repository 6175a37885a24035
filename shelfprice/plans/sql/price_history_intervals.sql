WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (price != previous_price)
            OVER (PARTITION BY retailer, product ORDER BY price_day) AS stretch
    FROM price_steps
)
SELECT
    retailer, product, min(price_day) AS valid_from, lead(min(price_day)) OVER item AS valid_to,
    price, lag(price) OVER item AS previous_price, count(*) AS observations
FROM numbered
GROUP BY retailer, product, stretch, price
WINDOW item AS (PARTITION BY retailer, product ORDER BY stretch)
