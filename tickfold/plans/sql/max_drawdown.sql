WITH quotes AS (
    SELECT *, max(price) OVER (PARTITION BY currency ORDER BY dates) AS peak,
           1 - price / peak AS drawdown
    FROM {{usable_quotes}}
), worst AS (
    SELECT currency, drawdown, CASE WHEN drawdown > 0 THEN peak END AS peak_price,
           CASE WHEN drawdown > 0 THEN dates END AS trough_dates
    FROM quotes
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY drawdown DESC, dates) = 1
)
SELECT currency, worst.drawdown, peak_price, min(dates) FILTER (price = peak_price) AS peak_dates,
       trough_dates,
       min(dates) FILTER (dates > trough_dates AND price >= peak_price) AS recovered_dates
FROM worst JOIN quotes USING (currency)
GROUP BY currency, worst.drawdown, peak_price, trough_dates
