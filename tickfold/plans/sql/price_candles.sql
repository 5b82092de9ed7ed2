SELECT currency, grain, date_trunc(grain, dates) AS bar_start,
       arg_min(price, dates) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, dates) AS close_price, count(*) AS n_quotes
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {{usable_quotes}})
GROUP BY ALL
