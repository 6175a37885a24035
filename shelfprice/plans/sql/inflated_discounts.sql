SELECT
    spell.retailer, spell.product, first_day, offer.price, offer.list_price,
    min(earlier.price) AS prior_low, max(earlier.price) AS prior_high,
    CASE
        WHEN prior_low IS NULL THEN 'unknown'
        WHEN offer.price < prior_low THEN 'genuine'
        ELSE 'no_saving'
    END AS verdict,
    offer.list_price > prior_high AS list_inflated
FROM promotion_spells AS spell
JOIN daily_prices AS offer
    ON offer.retailer = spell.retailer AND offer.product = spell.product
    AND offer.price_day = first_day
LEFT JOIN daily_prices AS earlier
    ON earlier.retailer = spell.retailer AND earlier.product = spell.product
    AND earlier.price_day BETWEEN first_day - 30 AND first_day - 1
GROUP BY spell.retailer, spell.product, first_day, offer.price, offer.list_price
