SELECT topic, partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN id IS NULL THEN 'no_id'
            WHEN bad_number THEN 'bad_number'
            WHEN bad_time THEN 'bad_time'
            WHEN topic != 'crypto_' || id THEN 'wrong_topic' END AS reason,
       coalesce(octet_length(payload), 0) AS n_bytes
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
