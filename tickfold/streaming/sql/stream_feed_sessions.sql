WITH pauses AS (
    SELECT topic, broker_ts,
           broker_ts > lag(broker_ts) OVER (PARTITION BY topic ORDER BY broker_ts)
               + INTERVAL 90 MINUTE AS starts
    FROM quote_messages
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY topic ORDER BY broker_ts) AS session
    FROM pauses
)
SELECT topic, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts, count(*) AS n_messages
FROM numbered
GROUP BY topic, session
