WITH votes AS (
    SELECT currency, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS slot_start, price
    FROM {{decoded_items}}
    WHERE currency IS NOT NULL AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY currency, slot_start, collector_id
        ORDER BY fetched_at DESC, snapshot_id DESC, item_index DESC
    ) = 1
), compared AS (
    SELECT *, median(price) OVER (PARTITION BY currency, slot_start) AS median_price FROM votes
)
SELECT currency, slot_start, count(*) AS n_votes, median_price,
       count(*) FILTER (abs(ln(price / median_price)) > 0.01) AS n_dissenting,
       CASE WHEN n_votes = 1 THEN 'single'
            WHEN 2 * n_dissenting < n_votes THEN 'agreed'
            ELSE 'disputed' END AS status
FROM compared
GROUP BY currency, slot_start, median_price
