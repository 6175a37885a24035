SELECT
    category, date_trunc('month', price_day)::DATE AS month_start, count(*) AS observations,
    quantile_cont(unit_price, 0.10) AS p10, quantile_cont(unit_price, 0.25) AS p25,
    quantile_cont(unit_price, 0.50) AS p50, quantile_cont(unit_price, 0.75) AS p75,
    quantile_cont(unit_price, 0.90) AS p90
FROM daily_prices
GROUP BY ALL
