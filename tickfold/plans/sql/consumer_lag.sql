WITH positions AS (
    SELECT consumer, topic, partition_id, max(last_offset) AS committed_offset
    FROM (
        SELECT consumer, topic, partition_id, last_offset FROM consumer_offsets
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT consumer) FROM consumer_offsets)), *, NULL
        FROM (SELECT DISTINCT topic, partition_id FROM quote_messages)
    )
    GROUP BY ALL
)
SELECT consumer, topic, partition_id, committed_offset, max(msg_offset) AS end_offset,
       count(msg_offset) FILTER ((msg_offset > committed_offset) IS NOT FALSE) AS n_unread,
       min(broker_ts) FILTER ((msg_offset > committed_offset) IS NOT FALSE) AS oldest_unread_ts,
       CASE WHEN end_offset IS NULL THEN 'no_log'
            WHEN committed_offset IS NULL THEN 'no_commit'
            WHEN committed_offset + 1 < min(msg_offset) THEN 'expired'
            WHEN committed_offset > end_offset THEN 'ahead'
            WHEN n_unread > 0 THEN 'behind'
            ELSE 'current' END AS status
FROM positions LEFT JOIN quote_messages USING (topic, partition_id)
GROUP BY consumer, topic, partition_id, committed_offset
