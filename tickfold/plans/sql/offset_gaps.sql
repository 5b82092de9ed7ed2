SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS n_missing,
       lag(broker_ts) OVER log AS before_ts, broker_ts AS after_ts
FROM quote_messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
