WITH sightings AS (
    SELECT snapshot_id, collector_id, fetched_at,
           (
               SELECT last(CASE WHEN field.type = 'VARCHAR' THEN field.value ->> '$' END
                           ORDER BY field.id)
               FROM json_each(item.value) AS field WHERE field.key = 'id'
           ) AS asset_id
    FROM market_snapshots, json_each(CASE WHEN try(json_type(body)) = 'ARRAY' THEN body END) AS item
    WHERE item.type = 'OBJECT'
)
SELECT collector_id, asset_id, count(DISTINCT snapshot_id) AS n_responses,
       max(fetched_at) AS last_fetched_at
FROM watchlists LEFT JOIN sightings USING (collector_id, asset_id)
GROUP BY collector_id, asset_id
