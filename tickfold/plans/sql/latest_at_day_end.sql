SELECT as_of_day, currency,
       arg_max(dates, tick_seq) FILTER (dates IS NOT NULL) AS "timestamp",
       arg_max(price, tick_seq) FILTER (price IS NOT NULL) AS price,
       arg_max(volume, tick_seq) FILTER (volume IS NOT NULL) AS volume,
       arg_max(market_cap, tick_seq) FILTER (market_cap IS NOT NULL) AS market_cap
FROM {{distinct_ticks}}
JOIN batch_runs USING (batch_id)
JOIN (SELECT DISTINCT started_at::DATE AS as_of_day FROM batch_runs)
  ON started_at::DATE <= as_of_day
WHERE currency IS NOT NULL
GROUP BY as_of_day, currency
