-- Each object of a landed response with its tick and its place in arrival order.
WITH objects AS (
    SELECT snapshot_id, collector_id, fetched_at, key::INTEGER AS item_index, value::VARCHAR AS doc,
           row_number() OVER (ORDER BY fetched_at, snapshot_id, key::INTEGER) AS arrival
    FROM market_snapshots, json_each(CASE WHEN try(json_type(body)) = 'ARRAY' THEN body END)
    WHERE type = 'OBJECT'
)
SELECT * FROM {{decoded_objects}}
