WITH split AS (
    SELECT DISTINCT product, regexp_extract_all(strip_accents(product), '[a-z]+|[0-9]+') AS words
    FROM daily_prices
), terms AS (
    SELECT DISTINCT
        product,
        unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM split
)
SELECT
    term, count(DISTINCT product) AS products, count(DISTINCT retailer) AS retailers,
    avg(unit_price) AS mean_unit_price
FROM terms
JOIN daily_prices USING (product)
WHERE NOT regexp_matches(term, '[0-9]')
GROUP BY term
HAVING products >= 5
