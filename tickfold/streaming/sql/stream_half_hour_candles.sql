SELECT currency, time_bucket(INTERVAL 30 MINUTE, dates) AS bar_start,
       first(price ORDER BY dates, tick_seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY dates, tick_seq) AS close_price,
       count(*) AS n_ticks
FROM {{distinct_ticks}}
WHERE currency IS NOT NULL AND dates IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ALL
