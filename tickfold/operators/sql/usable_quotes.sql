-- One finite positive price per currency and time.
SELECT currency, dates, max(price) AS price
FROM price_history
WHERE currency IS NOT NULL AND dates IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY currency, dates
