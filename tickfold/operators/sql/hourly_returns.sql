WITH closes AS {{hourly_closes}}
SELECT this.currency, this.hour_start, ln(this.close_price / earlier.close_price) AS log_return
FROM closes AS this JOIN closes AS earlier
  ON this.currency = earlier.currency AND this.hour_start = earlier.hour_start + INTERVAL 1 HOUR
