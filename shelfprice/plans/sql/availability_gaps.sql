SELECT
    step.retailer, product, previous_day AS last_seen, step.price_day AS back_on,
    count(*) AS missed_visits, previous_price AS price_before, price AS price_after
FROM price_steps AS step
JOIN retailer_visits AS visit
    ON visit.retailer = step.retailer
    AND visit.price_day > previous_day AND visit.price_day < step.price_day
GROUP BY ALL
