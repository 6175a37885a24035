WITH ranges AS (
    SELECT
        retailer, product, arg_max(unit_price, price_day) AS price,
        count(*) OVER (PARTITION BY retailer) AS size
    FROM daily_prices
    GROUP BY retailer, product
)
SELECT
    a.retailer AS retailer_a, b.retailer AS retailer_b, count(*) AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS similarity,
    geomean(a.price / b.price) AS price_ratio
FROM ranges AS a
JOIN ranges AS b ON a.product = b.product AND a.retailer < b.retailer
GROUP BY a.retailer, b.retailer, a.size, b.size
HAVING 2 * count(*) >= a.size + b.size - count(*)
