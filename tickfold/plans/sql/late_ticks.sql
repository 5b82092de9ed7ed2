WITH compared AS (
    SELECT currency, (epoch_us(max(dates) OVER earlier) - epoch_us(dates)) / 1e6 AS behind,
           row_number() OVER (PARTITION BY currency, dates ORDER BY tick_seq) > 1 AS repeated
    FROM {{distinct_ticks}}
    WHERE currency IS NOT NULL AND dates IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY currency ORDER BY tick_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT currency, count(*) AS n_ticks, count(*) FILTER (behind > 0) AS n_late,
       count(*) FILTER (repeated) AS n_repeated, max(behind) FILTER (behind > 0) AS max_late_seconds
FROM compared
GROUP BY currency
