-- The stored index after the enclosing statement's "applied" have been upserted into it.
SELECT currency,
       coalesce(fresh."timestamp", stored.quoted_at) AS "timestamp",
       coalesce(fresh.price, stored.price) AS price,
       coalesce(fresh.volume, stored.volume) AS volume,
       coalesce(fresh.market_cap, stored.market_cap) AS market_cap
FROM {{last_values}} AS fresh FULL JOIN latest_index AS stored USING (currency)
