SELECT snapshot_id, collector_id, fetched_at,
       first(snapshot_id) OVER copies AS first_snapshot_id,
       (epoch_us(fetched_at) - epoch_us(first(fetched_at) OVER copies)) / 1e6 AS seconds_later
FROM {{validate_snapshots}} JOIN market_snapshots USING (snapshot_id, collector_id)
WHERE status = 'ok'
WINDOW copies AS (PARTITION BY collector_id, body ORDER BY fetched_at, snapshot_id)
QUALIFY snapshot_id != first_snapshot_id
