WITH applied AS {{distinct_ticks}}
SELECT merged.*,
       CASE WHEN stored.currency IS NULL THEN 'inserted'
            WHEN merged."timestamp" IS DISTINCT FROM stored.quoted_at
              OR merged.price IS DISTINCT FROM stored.price
              OR merged.volume IS DISTINCT FROM stored.volume
              OR merged.market_cap IS DISTINCT FROM stored.market_cap THEN 'updated'
            ELSE 'unchanged' END AS action,
       stored.price AS old_price
FROM {{upserted_index}} AS merged LEFT JOIN latest_index AS stored USING (currency)
