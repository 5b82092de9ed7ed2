WITH quotes AS (
    SELECT *, price BETWEEN 0.99::DOUBLE AND 1.01::DOUBLE AS on_peg FROM {{usable_quotes}}
), numbered AS (
    SELECT *, sum(on_peg::INTEGER) OVER series AS run, lead(dates) OVER series AS next_dates
    FROM quotes
    WINDOW series AS (PARTITION BY currency ORDER BY dates)
    QUALIFY avg(on_peg::INTEGER) OVER (PARTITION BY currency) > 0.5
)
SELECT currency, min(dates) AS start_dates, max(dates) AS end_dates,
       arg_max_null(next_dates, dates) AS recovered_dates, count(*) AS n_quotes,
       min(price) AS low_price, max(price) AS high_price
FROM numbered
WHERE NOT on_peg
GROUP BY currency, run
