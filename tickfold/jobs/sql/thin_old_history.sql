WITH quotes AS (
    SELECT * EXCLUDE (n_copies),
           dates >= date_trunc('day', max(dates) OVER ()) - INTERVAL 2 DAY AS is_recent
    FROM {{compact_history}}
    WHERE price > 0
)
SELECT * EXCLUDE (is_recent), CASE WHEN is_recent THEN 1 ELSE count(*) OVER hour END AS n_quotes
FROM quotes
WINDOW hour AS (PARTITION BY currency, date_trunc('hour', dates))
QUALIFY is_recent OR dates = max(dates) OVER hour
