WITH assets AS (
    SELECT currency, max(dates) AS last_seen,
           coalesce(max(dates) < TIMESTAMPTZ '2025-04-01 00:00:00+00', false) AS retired,
           count(*) FILTER (is_row) AS n_rows,
           count(*) FILTER (NOT is_row) AS n_documents
    FROM (
        SELECT currency, dates, true AS is_row FROM price_history
        UNION ALL SELECT currency, quoted_at, false FROM latest_index
    )
    WHERE currency IS NOT NULL
    GROUP BY currency
)
SELECT currency, last_seen, retired,
       if(retired, 0, n_rows) AS n_live_rows,
       if(retired, n_rows, 0) AS n_archived_rows,
       if(retired, 0, n_documents) AS n_live_documents,
       if(retired, n_documents, 0) AS n_archived_documents
FROM assets
