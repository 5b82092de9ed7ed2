SELECT *, median(price) OVER nearby AS median_price, ln(price / median_price) AS log_gap
FROM {{usable_quotes}}
WINDOW nearby AS (
    PARTITION BY currency ORDER BY dates
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(*) OVER nearby >= 4 AND abs(log_gap) > 0.2
