WITH committed AS (
    SELECT topic, partition_id,
           max(last_offset) FILTER (consumer = 'history') AS history,
           max(last_offset) FILTER (consumer = 'latest') AS latest
    FROM consumer_offsets
    GROUP BY topic, partition_id
), moved AS (
    SELECT topic, partition_id, msg_offset,
           row_number() OVER (PARTITION BY topic ORDER BY broker_ts, partition_id, msg_offset) - 1
               AS new_offset,
           coalesce(msg_offset <= history, false) AS history_read,
           coalesce(msg_offset <= latest, false) AS latest_read
    FROM quote_messages LEFT JOIN committed USING (topic, partition_id)
)
SELECT topic, partition_id, msg_offset, new_offset,
       CASE WHEN bool_and(history_read) OVER so_far THEN 'done'
            WHEN history_read THEN 'again' ELSE 'unread' END AS history_state,
       CASE WHEN bool_and(latest_read) OVER so_far THEN 'done'
            WHEN latest_read THEN 'again' ELSE 'unread' END AS latest_state
FROM moved
WINDOW so_far AS (PARTITION BY topic ORDER BY new_offset)
