WITH changes AS (
    SELECT dates::DATE AS quote_day, currency, arg_min(price, dates) AS open_price,
           arg_max(price, dates) AS close_price, close_price / open_price - 1 AS price_change
    FROM {{usable_quotes}}
    GROUP BY quote_day, currency
)
SELECT quote_day, CASE WHEN price_change > 0 THEN 'gain' ELSE 'loss' END AS side,
       (row_number() OVER (
           PARTITION BY quote_day, price_change > 0 ORDER BY abs(price_change) DESC, currency
       ))::INTEGER AS place,
       currency, open_price, close_price, price_change
FROM changes
WHERE price_change != 0
QUALIFY place <= 10
