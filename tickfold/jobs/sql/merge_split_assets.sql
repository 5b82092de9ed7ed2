WITH spellings AS (
    SELECT spelling, CAST(sum(n) AS BIGINT) AS n_rows,
           translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM (
        SELECT currency AS spelling, 1 AS n FROM price_history
        UNION ALL SELECT currency, 0 FROM latest_index
        UNION ALL SELECT asset_id, 0 FROM watchlists
    )
    WHERE spelling IS NOT NULL
    GROUP BY spelling
), assets AS (
    SELECT folded, first(spelling ORDER BY n_rows DESC, spelling DESC) AS currency,
           count(*) AS n_spellings,
           CAST(sum(n_rows) AS BIGINT) AS n_history_rows,
           CAST(sum(n_rows) - max(n_rows) AS BIGINT) AS n_respelt
    FROM spellings
    GROUP BY folded
), watched AS (
    SELECT folded, count(DISTINCT collector_id) AS n_collectors
    FROM watchlists JOIN spellings ON asset_id = spelling
    GROUP BY folded
), documents AS (
    SELECT folded, quoted_at, price
    FROM latest_index JOIN spellings ON currency = spelling
    QUALIFY row_number() OVER (
        PARTITION BY folded ORDER BY quoted_at DESC NULLS LAST, spelling DESC
    ) = 1
)
SELECT currency, n_spellings, n_history_rows, n_respelt, coalesce(n_collectors, 0) AS n_collectors,
       quoted_at, price
FROM assets LEFT JOIN watched USING (folded) LEFT JOIN documents USING (folded)
