WITH closes AS (
    SELECT currency, date_trunc('hour', dates) AS hour_start, price, market_cap
    FROM price_history
    WHERE currency IS NOT NULL AND dates IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(market_cap) AND market_cap > 0
    QUALIFY row_number() OVER (
        PARTITION BY currency, hour_start ORDER BY dates DESC, price DESC, market_cap DESC
    ) = 1
), hours AS (
    SELECT this.hour_start, count(earlier.currency) AS n_members,
           coalesce(exp(
               sum(earlier.market_cap * ln(this.price / earlier.price)) / sum(earlier.market_cap)
           ), 1) AS growth
    FROM closes AS this LEFT JOIN closes AS earlier
      ON this.currency = earlier.currency AND this.hour_start = earlier.hour_start + INTERVAL 1 HOUR
    GROUP BY this.hour_start
)
SELECT *, 100 * product(growth) OVER (ORDER BY hour_start) AS index_level FROM hours
