SELECT * EXCLUDE (loaded_at)
FROM price_observations
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY retailer, product, price_day)
