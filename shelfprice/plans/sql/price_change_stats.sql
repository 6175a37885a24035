SELECT
    retailer, date_trunc('month', price_day)::DATE AS month_start, count(*) AS comparisons,
    count(*) FILTER (price > previous_price) AS rises,
    count(*) FILTER (price < previous_price) AS cuts,
    median(abs(price - previous_price) / previous_price) FILTER (price != previous_price)
        AS median_change
FROM price_steps
WHERE previous_day IS NOT NULL
GROUP BY ALL
