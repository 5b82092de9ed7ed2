-- Each row of the enclosing statement's "objects", with the typed tick that its JSON text holds.
WITH members AS (
    SELECT doc, key, arg_max_null(type, member.id) AS type,
           arg_max_null(value ->> '$', member.id) AS text
    FROM (SELECT DISTINCT doc FROM objects), json_each(doc) AS member
    GROUP BY doc, key
), typed AS (
    SELECT *,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text::DOUBLE END AS number,
           CASE WHEN key != 'last_updated' THEN NULL
                WHEN type IN ('BIGINT', 'UBIGINT') THEN try(to_timestamp(text::BIGINT))
                WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') THEN try_cast(text AS TIMESTAMPTZ)
           END AS instant
    FROM members
    WHERE type != 'NULL'
), ticks AS (
    SELECT doc,
           max(text) FILTER (key = 'id') AS id,
           max(text) FILTER (key = 'symbol') AS symbol,
           max(text) FILTER (key = 'name') AS name,
           max(number) FILTER (key = 'current_price') AS current_price,
           max(number) FILTER (key = 'market_cap') AS market_cap,
           max(number) FILTER (key = 'total_volume') AS total_volume,
           max(instant) AS last_updated,
           bool_or(key = 'id' AND type = 'VARCHAR') AS routable,
           bool_or(key IN ('current_price', 'market_cap', 'total_volume') AND number IS NULL)
               AS bad_number,
           bool_or(key = 'last_updated' AND instant IS NULL AND type NOT IN ('BIGINT', 'UBIGINT'))
               AS bad_time
    FROM typed
    GROUP BY doc
)
SELECT *, id AS currency, last_updated AS dates, current_price AS price, total_volume AS volume
FROM objects LEFT JOIN ticks USING (doc)
