WITH quotes AS {{usable_quotes}}, matched AS (
    SELECT quotes.*, CASE WHEN quotes.dates <= rates.dates + INTERVAL 1 HOUR THEN rates END AS rate
    FROM quotes ASOF LEFT JOIN (SELECT * FROM quotes WHERE currency = 'bitcoin') AS rates
      ON quotes.dates >= rates.dates
)
SELECT currency, dates, price, rate.dates AS base_dates, rate.price AS base_price,
       price / rate.price AS price_in_base
FROM matched
