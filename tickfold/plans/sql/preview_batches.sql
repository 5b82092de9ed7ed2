SELECT batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY tick_seq))::INTEGER AS row_no,
       tick_seq, currency, dates, price, volume, market_cap
FROM {{distinct_ticks}}
QUALIFY row_no <= 20
