SELECT topic, window_start, count(*) AS n_messages, sum(size)::BIGINT AS n_bytes,
       max(size) AS max_bytes
FROM (
    SELECT topic, coalesce(octet_length(payload), 0) AS size,
           time_bucket(INTERVAL 15 MINUTE, broker_ts) - to_minutes(15 * unnest(range(4)))
               AS window_start
    FROM quote_messages
)
GROUP BY topic, window_start
