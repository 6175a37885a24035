WITH judged AS (
    SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE - price_day > 7 AS late FROM price_observations
)
SELECT
    retailer, date_trunc('week', price_day)::DATE AS week_start,
    count(*) FILTER (NOT late) AS listings,
    count(*) FILTER (late) AS late_listings,
    avg(unit_price) FILTER (NOT late) AS mean_unit_price,
    min(unit_price) FILTER (NOT late) AS min_unit_price,
    max(unit_price) FILTER (NOT late) AS max_unit_price
FROM judged
GROUP BY ALL
