WITH departures AS (
    SELECT visit.retailer, visit.price_day, count(*) AS gone
    FROM retailer_visits AS visit
    JOIN daily_prices AS earlier
        ON earlier.retailer = visit.retailer AND earlier.price_day = previous_visit
    ANTI JOIN daily_prices AS later
        ON later.retailer = visit.retailer AND later.price_day = visit.price_day
        AND later.product = earlier.product
    GROUP BY ALL
)
SELECT
    retailer, price_day, previous_visit AS previous_day, products,
    count(*) FILTER (step.previous_day IS NULL) AS launched,
    count(*) FILTER (step.previous_day < previous_visit) AS relisted,
    coalesce(gone, 0) AS dropped
FROM retailer_visits
JOIN price_steps AS step USING (retailer, price_day)
LEFT JOIN departures USING (retailer, price_day)
GROUP BY retailer, price_day, previous_visit, products, gone
