WITH means AS (
    SELECT *, avg(close_price) OVER (series ROWS 5 PRECEDING) AS fast_mean,
           avg(close_price) OVER (series ROWS 23 PRECEDING) AS slow_mean
    FROM {{hourly_closes}}
    WINDOW series AS (PARTITION BY currency ORDER BY hour_start)
    QUALIFY row_number() OVER series >= 24
), trends AS (
    SELECT *, last_value(
        CASE WHEN fast_mean - slow_mean > 1e-9 * slow_mean THEN 'up'
             WHEN slow_mean - fast_mean > 1e-9 * slow_mean THEN 'down' END IGNORE NULLS
    ) OVER (PARTITION BY currency ORDER BY hour_start) AS trend
    FROM means
)
SELECT currency, hour_start, trend, close_price, fast_mean, slow_mean
FROM trends
QUALIFY trend != lag(trend) OVER (PARTITION BY currency ORDER BY hour_start)
