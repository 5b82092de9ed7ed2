WITH day_before AS (
    SELECT currency, arg_max(quotes.price, dates) AS price_24h_ago
    FROM latest_index JOIN {{usable_quotes}} AS quotes USING (currency)
    WHERE dates BETWEEN quoted_at - INTERVAL 48 HOUR AND quoted_at - INTERVAL 24 HOUR
    GROUP BY currency
), ranks AS (
    SELECT currency, rank() OVER (ORDER BY market_cap DESC) AS cap_rank
    FROM latest_index
    WHERE isfinite(market_cap) AND market_cap > 0
)
SELECT currency, price, market_cap, cap_rank, price_24h_ago,
       CASE WHEN isfinite(price) AND price > 0 THEN price / price_24h_ago - 1 END AS change_24h
FROM latest_index LEFT JOIN ranks USING (currency) LEFT JOIN day_before USING (currency)
