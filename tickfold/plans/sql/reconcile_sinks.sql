WITH newest AS (
    SELECT currency, max(dates) AS history_dates
    FROM price_history
    WHERE currency IS NOT NULL AND dates IS NOT NULL
    GROUP BY currency
)
SELECT currency, history_dates, quoted_at,
       CASE WHEN stored.currency IS NULL THEN 'only_history'
            WHEN history_dates IS NULL THEN 'only_index'
            WHEN quoted_at IS NULL THEN 'index_undated'
            WHEN quoted_at < history_dates THEN 'index_behind'
            WHEN quoted_at > history_dates THEN 'index_ahead'
            WHEN EXISTS (
                SELECT 1 FROM price_history AS history
                WHERE history.currency = stored.currency AND history.dates = history_dates
                  AND history.price IS NOT DISTINCT FROM stored.price
            ) THEN 'same'
            ELSE 'price_differs' END AS status
FROM newest FULL JOIN latest_index AS stored USING (currency)
