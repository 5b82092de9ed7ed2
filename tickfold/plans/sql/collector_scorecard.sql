SELECT collector_id, count(*) AS n_responses,
       count(*) FILTER (status = 'ok') AS n_good,
       count(*) FILTER (error_code = 429) AS n_rate_limited,
       count(*) FILTER (error_code != 429) AS n_service_errors,
       count(*) FILTER (status IN ('blank', 'not_json')) AS n_broken,
       count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'not_array' AND error_code IS NULL) AS n_other,
       max(fetched_at) FILTER (status = 'ok') AS last_good_at
FROM {{validate_snapshots}} JOIN market_snapshots USING (snapshot_id, collector_id)
GROUP BY collector_id
