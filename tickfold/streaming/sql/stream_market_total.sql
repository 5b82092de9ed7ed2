WITH caps AS (
    SELECT batches.batch_id, currency, arg_max(market_cap, tick_seq) AS market_cap,
           bool_or(ticks.batch_id = batches.batch_id) AS refreshed
    FROM (SELECT DISTINCT batch_id FROM tick_batches) AS batches
    LEFT JOIN (
        SELECT * FROM {{distinct_ticks}}
        WHERE currency IS NOT NULL AND isfinite(market_cap) AND market_cap > 0
    ) AS ticks ON ticks.batch_id <= batches.batch_id
    GROUP BY ALL
)
SELECT batch_id, count(currency) AS n_assets, count(*) FILTER (refreshed) AS n_refreshed,
       coalesce(sum(market_cap), 0) AS total_cap
FROM caps
GROUP BY batch_id
