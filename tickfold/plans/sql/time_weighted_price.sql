WITH spans AS (
    SELECT *, least(
        lead(dates) OVER (PARTITION BY currency ORDER BY dates), dates + INTERVAL 1 HOUR
    ) AS until
    FROM {{usable_quotes}}
), shares AS (
    SELECT currency, price, midnight::DATE AS quote_day,
           epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(dates, midnight))
               AS micros
    FROM (SELECT *, date_trunc('day', dates) + to_days(unnest([0, 1])) AS midnight FROM spans)
)
SELECT currency, quote_day, sum(micros) / 1e6 AS covered_seconds,
       sum(price * micros) / sum(micros) AS weighted_price
FROM shares
WHERE micros > 0
GROUP BY currency, quote_day
