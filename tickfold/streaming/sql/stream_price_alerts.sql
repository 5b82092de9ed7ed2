WITH fresh AS (
    SELECT * FROM {{distinct_ticks}}
    WHERE currency IS NOT NULL AND dates IS NOT NULL AND isfinite(price) AND price > 0
    QUALIFY (dates > max(dates) OVER (
        PARTITION BY currency ORDER BY tick_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT tick_seq, currency, dates AS last_updated,
       lag(price) OVER (PARTITION BY currency ORDER BY tick_seq) AS previous_price,
       price, ln(price / previous_price) AS log_change
FROM fresh
QUALIFY abs(log_change) > 0.02
