WITH polls AS (
    SELECT collector_id, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS slot, count(*) AS n,
           bool_or(try(json_array_length(body)) > 0) AS good
    FROM market_snapshots
    GROUP BY ALL
), schedule AS (
    SELECT collector_id,
           unnest((SELECT generate_series(min(slot), max(slot), INTERVAL 5 MINUTE) FROM polls))
               AS slot
    FROM (SELECT DISTINCT collector_id FROM polls)
), numbered AS (
    SELECT *, count(*) FILTER (good) OVER (PARTITION BY collector_id ORDER BY slot) AS run
    FROM schedule LEFT JOIN polls USING (collector_id, slot)
)
SELECT collector_id, min(slot) AS gap_start, max(slot) + INTERVAL 5 MINUTE AS gap_end,
       count(*) AS n_slots, coalesce(sum(n), 0)::BIGINT AS n_bad_responses
FROM numbered
WHERE good IS NOT TRUE
GROUP BY collector_id, run
