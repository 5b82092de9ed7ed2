WITH applied AS (
    SELECT * FROM {{distinct_ticks}}
    WHERE batch_id NOT IN (SELECT batch_id FROM batch_runs WHERE sink_error IS NOT NULL)
)
SELECT * FROM {{upserted_index}}
