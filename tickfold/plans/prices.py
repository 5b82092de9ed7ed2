"""Price series for charts and lookups, built on one usable price per currency and timestamp."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
)

from tickfold.functions.clock import (
    DAY,
    HALF_HOUR,
    HOUR,
    POLL_INTERVAL,
    SECOND,
    epoch_day_to_date,
    floor_time,
    micros_between,
    period_no,
    period_start,
)
from tickfold.functions.numbers import floor_div
from tickfold.operators.quotes import (
    QUOTE_KEY,
    priced_rows,
    usable_quotes,
    usable_series,
)
from tickfold.operators.series import Series, preceding_max
from tickfold.operators.trailing import periodic_slice_boundaries, trailing_stats
from tickfold.schemas import BASE_ASSET
from tickfold.sources.tables import read_table

# Quote staleness limits for forward filling, time-weighted means and conversion rates.
MAX_FORWARD_FILL = HALF_HOUR
MAX_QUOTE_VALIDITY = HOUR
MAX_BASE_AGE = HOUR


def validity_periods(history: DataFrame) -> DataFrame:
    """Collapse consecutive usable quotes at one price into a row valid until the price changes."""
    series, quotes = usable_series(history)
    return series.runs(quotes, ["price"]).selectExpr(
        "currency",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "price",
        "run_length AS n_quotes",
    )


def candles(history: DataFrame) -> DataFrame:
    """Aggregate usable quotes into hourly and daily (UTC) OHLC candles per currency."""
    hourly_bars = (
        usable_quotes(history)
        .groupBy("currency", floor_time("dates", HOUR).alias("hour"))
        .agg(
            min_by("price", "dates").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", "dates").alias("close"),
            count("*").alias("n"),
        )
    )
    grains = stack(lit(2), lit("hour"), "hour", lit("day"), floor_time("hour", DAY))
    return (
        hourly_bars.select("*", grains.alias("grain", "bar_start"))
        .groupBy("currency", "grain", "bar_start")
        .agg(
            min_by("open", "hour").alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            max_by("close", "hour").alias("close_price"),
            F.sum("n").alias("n_quotes"),
        )
    )


def grid_prices(history: DataFrame) -> DataFrame:
    """Resample to the polling grid using the latest usable quote younger than ``MAX_FORWARD_FILL``.

    Prices are forward-filled, not interpolated. ``carried`` flags those a poll interval old or more.
    """
    first_point = -floor_div(-unix_micros("dates"), POLL_INTERVAL)
    latest = (
        priced_rows(history)
        .groupBy("currency", first_point.alias("point"))
        .agg(F.max(struct("dates", "price")).alias("quote"))
    )
    # The window sees at most one row per currency and grid point, regardless of quote frequency.
    point = col("point")
    next_point = lead("point").over(Window.partitionBy("currency").orderBy("point"))
    return (
        latest.withColumn(
            "end", least(next_point, point + MAX_FORWARD_FILL // POLL_INTERVAL)
        )
        .withColumn("grid_point", explode(sequence(point, col("end") - 1)))
        .select(
            "currency",
            period_start("grid_point", POLL_INTERVAL).alias("grid_ts"),
            "quote.price",
            col("quote.dates").alias("quote_dates"),
            (col("grid_point") > point).alias("carried"),
        )
    )


def with_trailing_day_stats(history: DataFrame) -> DataFrame:
    """Return usable quotes with rolling 24-hour statistics, inclusive of the current quote."""
    quotes = usable_quotes(history)
    boundaries = periodic_slice_boundaries(history, "dates", DAY, ["currency"])
    return trailing_stats(
        quotes, "currency", "dates", "price", DAY, boundaries
    ).selectExpr(
        *QUOTE_KEY,
        "price",
        "count AS n_quotes",
        "max AS high_price",
        "min AS low_price",
        "sum / count AS mean_price",
    )


def time_weighted_means(history: DataFrame) -> DataFrame:
    """Compute the time-weighted mean price and seconds covered per currency and UTC day.

    Each usable quote is valid until the next one, capped at ``MAX_QUOTE_VALIDITY``. Intervals that
    cross midnight are split between the two days.
    """
    series, quotes = usable_series(history)
    start = unix_micros("dates")
    end = least(unix_micros("next_dates"), start + MAX_QUOTE_VALIDITY)
    day_start = col("day") * DAY
    duration = least(end, day_start + DAY) - greatest(start, day_start)
    return (
        series.with_shifted(quotes, next_dates=("dates", 1))
        .withColumn(
            "day", explode(sequence(floor_div(start, DAY), floor_div(end - 1, DAY)))
        )
        .groupBy("currency", epoch_day_to_date("day").alias("quote_day"))
        .agg(
            (F.sum(duration) / SECOND).alias("covered_seconds"),
            (F.sum(col("price") * duration) / F.sum(duration)).alias("weighted_price"),
        )
    )


def in_base_asset(history: DataFrame, base: str = BASE_ASSET) -> DataFrame:
    """Convert usable quotes to units of ``base``, giving null if the rate is missing or stale.

    The as-of join is a running maximum over the quotes of all currencies, bucketed into periods of
    ``MAX_BASE_AGE``. Each period is seeded with the last base quote of the previous period.
    On equal timestamps the base quote sorts first, so the other quotes can match it.
    """
    is_base = col("currency") == base
    period = period_no("dates", MAX_BASE_AGE)
    window_cols = {"period": period, "turn": when(~is_base, F.hash("currency"))}
    series = Series.by_quantiles(
        history.withColumns(window_cols), ["period"], ["dates", "turn"]
    )

    rate = struct("dates", "price")
    quotes = usable_quotes(history).withColumns(
        window_cols | {"offer": when(is_base, rate)}
    )
    seed_rates = (
        priced_rows(history.filter(is_base))
        .groupBy((period + 1).alias("period"))
        .agg(F.max("dates").alias("dates"), F.max(rate).alias("offer"))
    )
    seeded_quotes = quotes.unionByName(seed_rates, allowMissingColumns=True)
    is_fresh = micros_between("rate.dates", "dates") <= MAX_BASE_AGE
    return (
        series.with_running(seeded_quotes, earlier=preceding_max("offer"))
        .filter("currency IS NOT NULL")
        .withColumn("rate", coalesce("offer", "earlier"))
        .withColumn("rate", when(is_fresh, col("rate")))
        .selectExpr(
            *QUOTE_KEY,
            "price",
            "rate.dates AS base_dates",
            "rate.price AS base_price",
            "price / rate.price AS price_in_base",
        )
    )


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous price validity periods; each currency's last period is open-ended."""
    return validity_periods(read_table(spark, data_dir, "price_history"))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the price history into hourly and daily OHLC candles."""
    return candles(read_table(spark, data_dir, "price_history"))


def five_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample quotes to five-minute intervals, forward-filling prices under 30 minutes old."""
    return grid_prices(read_table(spark, data_dir, "price_history"))


def trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's rolling 24-hour count, high, low and mean at every quote."""
    return with_trailing_day_stats(read_table(spark, data_dir, "price_history"))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), so polling bursts add no weight."""
    return time_weighted_means(read_table(spark, data_dir, "price_history"))


def price_in_bitcoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each quote to bitcoin using the as-of bitcoin price, with a one-hour tolerance."""
    return in_base_asset(read_table(spark, data_dir, "price_history"))
