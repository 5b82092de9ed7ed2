SELECT topic, partition_id, msg_offset, currency, dates, price, volume, market_cap
FROM {{decoded_messages}} AS message
WHERE NOT EXISTS (
    SELECT 1 FROM consumer_offsets AS saved
    WHERE consumer = 'history' AND saved.topic = message.topic
      AND saved.partition_id = message.partition_id AND last_offset >= msg_offset
)
