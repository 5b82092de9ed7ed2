WITH caps AS (
    SELECT dates::DATE AS quote_day, currency,
           first(market_cap ORDER BY dates DESC, market_cap DESC) AS market_cap
    FROM price_history
    WHERE currency IS NOT NULL AND dates IS NOT NULL AND isfinite(market_cap) AND market_cap > 0
    GROUP BY ALL
), shares AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY quote_day) AS cap_share FROM caps
)
SELECT *, row_number() OVER ranking AS cap_rank, sum(cap_share) OVER ranking AS cumulative_share
FROM shares
WINDOW ranking AS (PARTITION BY quote_day ORDER BY market_cap DESC, currency)
