SELECT tick_seq, batch_id, currency, dates AS last_updated,
       max(dates) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 HOUR AS limit_ts
FROM {{distinct_ticks}}
QUALIFY dates < limit_ts
