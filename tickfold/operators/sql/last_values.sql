-- Per currency of the enclosing statement's "applied", each column's last non-null value.
SELECT currency,
       arg_max(dates, arrival) FILTER (dates IS NOT NULL) AS "timestamp",
       arg_max(price, arrival) FILTER (price IS NOT NULL) AS price,
       arg_max(volume, arrival) FILTER (volume IS NOT NULL) AS volume,
       arg_max(market_cap, arrival) FILTER (market_cap IS NOT NULL) AS market_cap
FROM applied
WHERE currency IS NOT NULL
GROUP BY currency
