WITH closes AS (
    SELECT currency, time_bucket(INTERVAL 30 MINUTE, dates) AS bar_start,
           arg_max(price, dates) AS close_price
    FROM {{usable_quotes}}
    GROUP BY ALL
)
SELECT this.currency, this.bar_start, ln(this.close_price / earlier.close_price) AS log_return
FROM closes AS this JOIN closes AS earlier
  ON this.currency = earlier.currency AND this.bar_start = earlier.bar_start + INTERVAL 30 MINUTE
