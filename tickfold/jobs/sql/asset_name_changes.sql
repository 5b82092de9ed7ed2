WITH sightings AS (
    SELECT id, symbol, name, last_updated
    FROM tick_batches
    WHERE id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY tick_seq DESC) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY [symbol, name] IS DISTINCT FROM
        lag([symbol, name]) OVER (PARTITION BY id ORDER BY last_updated)
)
SELECT id, (row_number() OVER versions)::INTEGER AS version_no, symbol, name,
       last_updated AS valid_from, lead(last_updated) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY id ORDER BY last_updated)
