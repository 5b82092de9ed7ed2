SELECT currency, dates AS "timestamp", price, volume, market_cap, tick_seq
FROM {{distinct_ticks}}
WHERE currency IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY dates DESC NULLS LAST, tick_seq DESC) = 1
