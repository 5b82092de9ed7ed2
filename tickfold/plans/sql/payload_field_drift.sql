WITH members AS (
    SELECT broker_ts::DATE AS broker_day, topic, key AS field_name, arg_max(type, id) AS kind
    FROM {{message_objects}}, json_each(doc)
    GROUP BY arrival, broker_ts, topic, key
)
SELECT broker_day, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_messages, count(DISTINCT topic) AS n_topics,
       field_name IN (
           'id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume', 'last_updated'
       ) AS declared
FROM members
GROUP BY ALL
