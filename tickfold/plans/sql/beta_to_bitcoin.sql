WITH returns AS {{hourly_returns}}
SELECT asset.currency, count(*) AS n_hours,
       CASE WHEN count(DISTINCT base.log_return) > 1
            THEN regr_slope(asset.log_return, base.log_return) END AS beta,
       CASE WHEN count(DISTINCT base.log_return) > 1 AND count(DISTINCT asset.log_return) > 1
            THEN corr(asset.log_return, base.log_return) END AS correlation
FROM returns AS asset JOIN returns AS base USING (hour_start)
WHERE base.currency = 'bitcoin'
GROUP BY asset.currency
HAVING n_hours >= 24
