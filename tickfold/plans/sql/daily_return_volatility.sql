WITH steps AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY currency ORDER BY dates)) AS step
    FROM {{usable_quotes}}
), days AS (
    SELECT currency, dates::DATE AS quote_day, arg_max(price, dates) AS close_price,
           count(step) AS n_steps, sqrt(sum(step * step)) AS volatility
    FROM steps
    GROUP BY ALL
)
SELECT today.currency, today.quote_day, today.close_price,
       today.close_price / yesterday.close_price - 1 AS day_return, today.n_steps, today.volatility
FROM days AS today LEFT JOIN days AS yesterday
  ON today.currency = yesterday.currency AND today.quote_day = yesterday.quote_day + 1
