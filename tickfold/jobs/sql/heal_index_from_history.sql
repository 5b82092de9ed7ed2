WITH priced AS (
    SELECT currency, dates, price,
           if(isfinite(volume), volume, NULL) AS volume,
           if(isfinite(market_cap), market_cap, NULL) AS market_cap
    FROM price_history
    WHERE currency IS NOT NULL AND dates IS NOT NULL AND isfinite(price) AND price > 0
), repairs AS (
    SELECT priced.*
    FROM priced LEFT JOIN latest_index USING (currency)
    WHERE quoted_at IS NULL OR quoted_at < dates
    QUALIFY row_number() OVER (
        PARTITION BY currency
        ORDER BY dates DESC, priced.price DESC, priced.market_cap DESC NULLS LAST,
                 priced.volume DESC NULLS LAST
    ) = 1
)
SELECT currency,
       coalesce(dates, quoted_at) AS "timestamp",
       coalesce(repairs.price, stored.price) AS price,
       coalesce(repairs.volume, stored.volume) AS volume,
       coalesce(repairs.market_cap, stored.market_cap) AS market_cap,
       CASE WHEN stored.currency IS NULL THEN 'inserted'
            WHEN dates IS NOT NULL THEN 'refreshed'
            ELSE 'kept' END AS action,
       quoted_at AS old_timestamp
FROM latest_index AS stored FULL JOIN repairs USING (currency)
