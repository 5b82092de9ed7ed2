WITH reached AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, dates) + to_minutes(5 * unnest(range(7))) AS grid_ts
    FROM {{usable_quotes}}
)
SELECT currency, grid_ts, arg_max(price, dates) AS price, max(dates) AS quote_dates,
       max(dates) <= grid_ts - INTERVAL 5 MINUTE AS carried
FROM reached
WHERE dates <= grid_ts AND dates > grid_ts - INTERVAL 30 MINUTE
GROUP BY currency, grid_ts
