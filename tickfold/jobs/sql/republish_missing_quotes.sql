SELECT id AS currency, last_updated, count(DISTINCT snapshot_id) AS n_snapshots,
       min(fetched_at) AS first_fetched_at
FROM {{decoded_items}}
ANTI JOIN (
    SELECT * FROM {{decoded_messages}} WHERE topic = 'crypto_' || id
) USING (id, last_updated)
WHERE id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY id, last_updated
