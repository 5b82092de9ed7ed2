SELECT currency, dates, arg_min(price, arrival) AS first_price,
       arg_max(price, arrival) AS corrected_price,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM {{decoded_messages}}
WHERE currency IS NOT NULL AND dates IS NOT NULL AND price IS NOT NULL
GROUP BY currency, dates
HAVING first_price != corrected_price
