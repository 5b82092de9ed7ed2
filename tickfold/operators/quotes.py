"""Project ticks to the sink schemas and build the cleaned price series used by the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, size, struct, when

from tickfold.functions.clock import HOUR, period_no
from tickfold.functions.columns import all_not_null
from tickfold.functions.numbers import is_positive, log_ratio
from tickfold.operators.series import Series

QUOTE_KEY = ("currency", "dates")
QUOTE_VALUES = ("price", "volume", "market_cap")

# Minimum number of hourly returns needed for meaningful statistics on an asset's price movement.
MIN_SHARED_HOURS = 24


def to_history(ticks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project ticks to the history schema, with ``passthrough_cols`` first."""
    return _project_ticks(ticks, passthrough_cols, "dates")


def to_quotes(ticks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project ticks to latest-quote index documents, with ``passthrough_cols`` first."""
    return _project_ticks(ticks, passthrough_cols, "timestamp")


def _project_ticks(
    ticks: DataFrame, passthrough_cols: tuple[str, ...], time_col: str
) -> DataFrame:
    return ticks.selectExpr(
        *passthrough_cols,
        "id AS currency",
        f"last_updated AS `{time_col}`",
        "current_price AS price",
        "total_volume AS volume",
        "market_cap",
    )


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ``price`` of each tick with an id, a timestamp and a finite, positive price."""
    valid = ticks.filter(
        all_not_null("id", "last_updated") & is_positive("current_price")
    )
    return valid.selectExpr(
        "tick_seq", "id AS currency", "last_updated", "current_price AS price"
    )


def priced_rows(history: DataFrame) -> DataFrame:
    """Return rows with a currency, a timestamp and a finite, positive price, keeping duplicates."""
    return history.filter(all_not_null(*QUOTE_KEY) & is_positive("price"))


def usable_quotes(history: DataFrame) -> DataFrame:
    """Deduplicate valid quotes to one price per currency and timestamp.

    The history does not record arrival order, so conflicts resolve to the highest price.
    """
    return priced_rows(history).groupBy(*QUOTE_KEY).agg(F.max("price").alias("price"))


def quote_series(history: DataFrame) -> Series:
    """Build a time-ordered ``Series`` per currency, sliced by the time quantiles of ``history``."""
    return Series.by_quantiles(history, ["currency"], ["dates"])


def usable_series(history: DataFrame) -> tuple[Series, DataFrame]:
    """Return the quote series and the valid, deduplicated quotes partitioned by its slices."""
    series = quote_series(history)
    return series, series.without_ties(
        priced_rows(history), F.max("price").alias("price")
    )


def price_steps(history: DataFrame) -> DataFrame:
    """Return cleaned quotes with ``step``, the quote-to-quote log return; null for the first."""
    series, quotes = usable_series(history)
    lagged = series.with_shifted(quotes, previous=("price", -1))
    return lagged.withColumn("step", log_ratio("price", "previous")).drop("previous")


def first_price() -> Column:
    """Aggregate ``priced_rows`` to the earliest price, breaking ties by highest price."""
    return -F.min(struct("dates", (-col("price")).alias("negated")))["negated"]


def last_price() -> Column:
    """Aggregate ``priced_rows`` to the latest price, breaking ties by highest price."""
    return F.max(struct("dates", "price"))["price"]


def closes(history: DataFrame, bar_size: int) -> DataFrame:
    """Return each currency's last valid price (``close``) per non-empty time bucket (``bar``).

    A currency has one row per bar regardless of its tick rate, so windows over bars stay small.
    """
    bar = period_no("dates", bar_size).alias("bar")
    return (
        priced_rows(history).groupBy("currency", bar).agg(last_price().alias("close"))
    )


def closes_with_caps(history: DataFrame, bar_size: int) -> DataFrame:
    """Like ``closes``, for rows with a positive market cap; ``close`` holds price and cap."""
    valid = priced_rows(history).filter(is_positive("market_cap"))
    close = F.max(struct("dates", "price", "market_cap")).alias("close")
    return valid.groupBy("currency", period_no("dates", bar_size).alias("bar")).agg(
        close
    )


def adjacent_bar_value(column: str, offset: int) -> Column:
    """Return the currency's ``column`` in the previous (-1) or next (1) bar, or null if missing."""
    window = Window.partitionBy("currency").orderBy("bar")
    shift = lead if offset > 0 else lag
    return when(
        shift("bar").over(window) == col("bar") + offset, shift(column).over(window)
    )


def bar_returns(history: DataFrame, bar_size: int) -> DataFrame:
    """Compute the close-to-close ``log_return`` wherever two consecutive bars exist."""
    return (
        closes(history, bar_size)
        .select(
            "currency",
            "bar",
            log_ratio("close", adjacent_bar_value("close", -1)).alias("log_return"),
        )
        .filter(all_not_null("log_return"))
    )


def hourly_return_lists(history: DataFrame) -> DataFrame:
    """Collect each currency's hourly returns into the arrays ``bars`` and ``returns``.

    Currencies with fewer than ``MIN_SHARED_HOURS`` returns are dropped.
    """
    return (
        bar_returns(history, HOUR)
        .groupBy("currency")
        .agg(collect_list(struct("bar", "log_return")).alias("known"))
        .filter(size("known") >= MIN_SHARED_HOURS)
        .selectExpr("currency", "known.bar AS bars", "known.log_return AS returns")
    )
