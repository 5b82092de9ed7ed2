WITH counts AS (
    SELECT batch_id, count(DISTINCT tick_seq) AS n FROM tick_batches GROUP BY batch_id
)
SELECT batch_id, coalesce(n, 0) AS n_rows,
       CASE WHEN n IS NULL THEN 'empty' WHEN sink_error IS NULL THEN 'written' ELSE 'failed' END
           AS status,
       CASE WHEN n > 0 THEN sink_error END AS error
FROM counts FULL JOIN batch_runs USING (batch_id)
