-- Each message with its place in arrival order, and its payload as "doc" if that is a JSON object.
SELECT *,
       row_number() OVER (ORDER BY broker_ts, topic, partition_id, msg_offset) AS arrival,
       CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS doc
FROM (SELECT *, try(decode(payload)) AS content FROM quote_messages)
