WITH spacings AS (
    SELECT currency, lag(dates) OVER (PARTITION BY currency ORDER BY dates) AS gap_start,
           dates AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM (SELECT DISTINCT currency, dates FROM price_history)
    WHERE currency IS NOT NULL AND dates IS NOT NULL
)
SELECT currency, gap_start, gap_end, micros / 1e6 AS gap_seconds,
       median(micros) OVER asset / 1e6 AS usual_seconds
FROM spacings
WINDOW asset AS (PARTITION BY currency)
QUALIFY gap_seconds > 600 AND micros > 3 * median(micros) OVER asset
