WITH applied AS (
    SELECT * FROM {{decoded_messages}} AS message
    WHERE NOT EXISTS (
        SELECT 1 FROM consumer_offsets AS saved
        WHERE consumer = 'latest' AND saved.topic = message.topic
          AND saved.partition_id = message.partition_id AND last_offset >= msg_offset
    )
)
SELECT * FROM {{upserted_index}}
