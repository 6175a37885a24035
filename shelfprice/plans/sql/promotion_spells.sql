WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (NOT on_offer) OVER (PARTITION BY retailer, product ORDER BY price_day)
            AS spell
    FROM price_steps
)
SELECT
    retailer, product, min(price_day) AS first_day, max(price_day) AS last_day,
    count(*) AS observations, min(price) AS lowest_price,
    first(previous_price ORDER BY price_day) AS price_before,
    last(next_price ORDER BY price_day) AS price_after
FROM numbered
WHERE on_offer
GROUP BY retailer, product, spell
