SELECT currency, dates, price, volume, market_cap, broker_ts
FROM {{decoded_messages}}
WHERE currency IS NOT NULL AND dates IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency, dates ORDER BY arrival) = 1
