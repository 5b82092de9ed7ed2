SELECT *, count(*) OVER day AS n_quotes, max(price) OVER day AS high_price,
       min(price) OVER day AS low_price, avg(price) OVER day AS mean_price
FROM {{usable_quotes}}
WINDOW day AS (
    PARTITION BY currency ORDER BY epoch_us(dates)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
