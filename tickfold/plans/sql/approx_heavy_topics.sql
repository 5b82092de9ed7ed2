SELECT broker_ts::DATE AS broker_day, topic, count(*) AS approx_messages,
       (sum(count(*)) OVER (PARTITION BY broker_day))::BIGINT AS day_messages
FROM quote_messages
GROUP BY broker_day, topic
QUALIFY 100 * approx_messages >= day_messages
