WITH damaged AS {{upsert_latest_past_failures}}, changed AS (
    SELECT * EXCLUDE (action, old_price) FROM {{merge_latest_changes}}
    EXCEPT
    SELECT * FROM damaged
)
SELECT changed.*, damaged."timestamp" AS damaged_timestamp, damaged.price AS damaged_price
FROM changed LEFT JOIN damaged USING (currency)
