WITH returns AS {{hourly_returns}}, pairs AS (
    SELECT DISTINCT a.asset_id AS currency_a, b.asset_id AS currency_b
    FROM watchlists AS a JOIN watchlists AS b USING (collector_id)
    WHERE a.asset_id < b.asset_id
)
SELECT currency_a, currency_b, count(*) AS n_hours,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM pairs
JOIN returns AS a ON a.currency = currency_a
JOIN returns AS b ON b.currency = currency_b AND a.hour_start = b.hour_start
GROUP BY currency_a, currency_b
HAVING n_hours >= 24
