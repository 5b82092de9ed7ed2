WITH model AS (
    SELECT currency, greatest(median(step), 0.001::DOUBLE) AS normal_step
    FROM (
        SELECT currency,
               abs(ln(price / lag(price) OVER (PARTITION BY currency ORDER BY dates))) AS step
        FROM {{usable_quotes}}
    )
    GROUP BY currency
    HAVING count(step) >= 30
)
SELECT tick_seq, currency, normal_step, ln(price / median(price) OVER recent) / normal_step AS score
FROM {{distinct_ticks}} JOIN model USING (currency)
WHERE isfinite(price) AND price > 0
WINDOW recent AS (PARTITION BY currency ORDER BY tick_seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND abs(score) > 20
