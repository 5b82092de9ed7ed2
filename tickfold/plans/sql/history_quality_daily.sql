SELECT currency, dates::DATE AS quote_day, count(*) AS n_rows,
       count(*) FILTER (price IS NULL) AS n_null_price,
       count(*) FILTER (NOT isfinite(price) OR price <= 0) AS n_bad_price,
       count(*) FILTER (volume IS NULL OR market_cap IS NULL) AS n_null_size,
       count(*) - count(DISTINCT (dates, price, volume, market_cap)) AS n_repeats,
       count(DISTINCT dates) FILTER (n_prices > 1) AS n_conflicts
FROM (
    SELECT *, count(DISTINCT price) OVER (PARTITION BY currency, dates) AS n_prices
    FROM price_history
)
GROUP BY ALL
