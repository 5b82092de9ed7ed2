WITH supplies AS (
    SELECT currency, dates::DATE AS quote_day,
           first(market_cap / price ORDER BY dates DESC, price DESC, market_cap DESC) AS supply
    FROM price_history
    WHERE currency IS NOT NULL AND dates IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(market_cap) AND market_cap > 0
    GROUP BY ALL
)
SELECT today.*, yesterday.supply AS previous_supply,
       today.supply / yesterday.supply - 1 AS supply_change
FROM supplies AS today
JOIN supplies AS yesterday
  ON today.currency = yesterday.currency AND today.quote_day = yesterday.quote_day + 1
WHERE abs(supply_change) > 0.05
