SELECT currency, count(*) AS n_rows,
       first_value(currency) OVER spellings AS usual_currency,
       first_value(count(*)) OVER spellings AS n_usual_rows
FROM price_history
WHERE currency IS NOT NULL
GROUP BY currency
WINDOW spellings AS (PARTITION BY lower(trim(currency, ' ')) ORDER BY count(*) DESC, currency)
QUALIFY currency != usual_currency
