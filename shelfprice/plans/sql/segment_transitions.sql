WITH months AS (
    SELECT
        retailer, product, date_trunc('month', price_day)::DATE AS month_start,
        arg_max(segment, price_day) AS segment
    FROM daily_prices
    GROUP BY ALL
)
SELECT
    later.month_start, earlier.segment AS from_segment, later.segment AS to_segment,
    count(*) AS listings,
    count(*) / sum(count(*)) OVER (PARTITION BY later.month_start, earlier.segment)
        AS share_of_origin
FROM months AS later
JOIN months AS earlier
    ON earlier.retailer = later.retailer AND earlier.product = later.product
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
GROUP BY later.month_start, earlier.segment, later.segment
