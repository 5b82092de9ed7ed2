WITH RECURSIVE quotes AS MATERIALIZED (
    SELECT *, row_number() OVER series AS n, price - lag(price) OVER series AS change
    FROM {{usable_quotes}}
    WINDOW series AS (PARTITION BY currency ORDER BY dates)
), smoothed AS (
    SELECT currency, dates, price, n, price AS ema_12, price AS ema_26,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM quotes
    WHERE n = 1
    UNION ALL
    SELECT quotes.currency, quotes.dates, quotes.price, quotes.n,
           (2 * quotes.price + 11 * ema_12) / 13,
           (2 * quotes.price + 25 * ema_26) / 27,
           coalesce((greatest(change, 0) + 13 * gain) / 14, greatest(change, 0)),
           coalesce((greatest(-change, 0) + 13 * loss) / 14, greatest(-change, 0))
    FROM smoothed JOIN quotes ON quotes.currency = smoothed.currency AND quotes.n = smoothed.n + 1
)
SELECT currency, dates, ema_12, ema_26,
       CASE WHEN gain + loss >= 1e-12 * price THEN 100 * gain / (gain + loss) END AS rsi_14
FROM smoothed
