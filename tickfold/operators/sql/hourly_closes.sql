SELECT currency, date_trunc('hour', dates) AS hour_start, arg_max(price, dates) AS close_price
FROM {{usable_quotes}}
GROUP BY ALL
