WITH bodies AS (
    SELECT *, try(json_type(body)) AS kind, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM market_snapshots
)
SELECT snapshot_id, collector_id,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN kind IS NULL THEN 'not_json'
            WHEN kind != 'ARRAY' THEN 'not_array'
            WHEN json_array_length(doc) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN kind = 'ARRAY' THEN json_array_length(doc)::INTEGER END AS n_items,
       CASE WHEN kind = 'ARRAY' THEN (
           SELECT count(*)::INTEGER FROM json_each(doc) WHERE json_type(value, '$.id') = 'VARCHAR'
       ) END AS n_routable,
       CASE WHEN json_type(doc, '$.status.error_code') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.status.error_code' AS BIGINT) END AS error_code
FROM bodies
