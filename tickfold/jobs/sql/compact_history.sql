WITH cleaned AS (
    SELECT currency, dates,
           CASE WHEN isfinite(price) THEN price END AS price,
           CASE WHEN isfinite(volume) THEN volume END AS volume,
           CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap
    FROM price_history
    WHERE currency IS NOT NULL AND dates IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY currency, dates) AS n_copies
FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY currency, dates
    ORDER BY price DESC NULLS LAST, market_cap DESC NULLS LAST, volume DESC NULLS LAST
) = 1
