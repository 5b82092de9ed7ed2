WITH documents AS (
    SELECT *, (epoch_us(max(quoted_at) OVER ()) - epoch_us(quoted_at)) / 1e6 AS age_seconds
    FROM latest_index
)
SELECT asset_id,
       CASE WHEN currency IS NULL THEN 'missing' WHEN quoted_at IS NULL THEN 'undated'
            ELSE 'stale' END AS status,
       quoted_at, age_seconds, count(DISTINCT collector_id) AS n_collectors
FROM watchlists LEFT JOIN documents ON asset_id = currency
WHERE quoted_at IS NULL OR age_seconds > 7200
GROUP BY ALL
