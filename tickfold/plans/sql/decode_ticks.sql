SELECT topic, partition_id, msg_offset,
       id, symbol, name, current_price, market_cap, total_volume, last_updated
FROM {{decoded_messages}}
