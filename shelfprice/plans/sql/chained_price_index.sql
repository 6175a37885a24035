WITH weekly AS (
    SELECT
        category, retailer, product, date_trunc('week', price_day)::DATE AS week_start,
        geomean(unit_price) AS price
    FROM daily_prices
    GROUP BY ALL
), links AS (
    SELECT
        category, week_start, count(earlier.price) AS matched_items,
        coalesce(geomean(weekly.price / earlier.price), 1) AS weekly_link
    FROM weekly
    LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly) AS earlier
        USING (category, retailer, product, week_start)
    GROUP BY ALL
)
SELECT *, 100 * product(weekly_link) OVER (PARTITION BY category ORDER BY week_start) AS price_index
FROM links
