WITH returns AS {{half_hour_returns}}, pairs AS (
    SELECT this.currency, this.bar_start::DATE AS day, earlier.log_return AS x, this.log_return AS y
    FROM returns AS this JOIN returns AS earlier
      ON this.currency = earlier.currency
     AND this.bar_start = earlier.bar_start + INTERVAL 30 MINUTE
), fits AS (
    SELECT currency, test_day, count(*) AS n_train,
           regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM (SELECT *, day + unnest([1, 2, 3]) AS test_day FROM pairs)
    GROUP BY currency, test_day
    HAVING n_train >= 24 AND min(x) < max(x)
)
SELECT fits.*, count(*) AS n_test, avg(abs(y - (intercept + slope * x))) AS model_mae,
       avg(abs(y)) AS naive_mae
FROM fits JOIN pairs ON fits.currency = pairs.currency AND test_day = day
GROUP BY ALL
