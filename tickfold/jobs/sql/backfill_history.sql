SELECT currency, dates, price, volume, market_cap
FROM {{decoded_messages}} ANTI JOIN price_history USING (currency, dates)
WHERE currency IS NOT NULL AND dates IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency, dates ORDER BY arrival DESC) = 1
