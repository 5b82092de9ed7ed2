WITH marked AS (
    SELECT *,
           price IS DISTINCT FROM lag(price) OVER (PARTITION BY currency ORDER BY dates) AS starts
    FROM {{usable_quotes}}
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY currency ORDER BY dates) AS run FROM marked
)
SELECT currency, min(dates) AS valid_from,
       lead(min(dates)) OVER (PARTITION BY currency ORDER BY run) AS valid_to,
       price, count(*) AS n_quotes
FROM numbered
GROUP BY currency, run, price
