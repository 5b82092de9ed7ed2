WITH applied AS (
    SELECT * FROM {{decoded_items}} WHERE id IN ('bitcoin', 'ethereum', 'solana', 'tether')
)
SELECT 'history' AS sink, currency, dates AS quoted_at, price, volume, market_cap
FROM applied
WHERE currency = 'bitcoin'
UNION ALL
SELECT 'latest', * FROM {{last_values}}
