WITH assets AS (
    SELECT lower(arg_max(symbol, tick_seq)) AS symbol, id,
           arg_max(market_cap, tick_seq) FILTER (isfinite(market_cap) AND market_cap > 0)
               AS market_cap
    FROM tick_batches
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT *, count(*) OVER (PARTITION BY symbol) AS n_assets,
       first(id) OVER (PARTITION BY symbol ORDER BY market_cap DESC NULLS LAST, id) AS leading_id
FROM assets
WHERE symbol IS NOT NULL
QUALIFY n_assets > 1
