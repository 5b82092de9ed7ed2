"""Per-asset risk metrics: returns, volatility, drawdowns, beta and depeg events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    max_by,
    try_divide,
    var_pop,
    when,
)

from tickfold.functions.clock import DAY, HOUR, epoch_day_to_date, period_no
from tickfold.functions.numbers import correlation, has_multiple_values
from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import (
    MIN_SHARED_HOURS,
    QUOTE_KEY,
    adjacent_bar_value,
    bar_returns,
    price_steps,
    priced_rows,
    usable_quotes,
    usable_series,
)
from tickfold.operators.series import preceding_max
from tickfold.schemas import BASE_ASSET
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize

# Inclusive price range within which a dollar-pegged asset is considered on peg.
PEG_BAND = (0.99, 1.01)


def daily_risk(history: DataFrame) -> DataFrame:
    """Compute the close, day-over-day return and realised volatility per currency and UTC day.

    Volatility is the square root of the sum of squared quote-to-quote log returns ending that day.
    It is not annualised, and outliers are not removed.
    """
    daily_bars = (
        price_steps(history)
        .groupBy("currency", period_no("dates", DAY).alias("bar"))
        .agg(
            max_by("price", "dates").alias("close_price"),
            count("step").alias("n_steps"),
            expr("sqrt(sum(step * step))").alias("volatility"),
        )
    )
    return daily_bars.select(
        "currency",
        epoch_day_to_date("bar").alias("quote_day"),
        "close_price",
        (col("close_price") / adjacent_bar_value("close_price", -1) - 1).alias(
            "day_return"
        ),
        "n_steps",
        "volatility",
    )


def worst_drawdowns(history: DataFrame) -> DataFrame:
    """Find each currency's maximum drawdown, with its peak, trough and recovery times.

    Drawdown is ``1 - price / running peak``, and ties resolve to the earliest trough. A price that
    never falls has a drawdown of 0 and null timestamps.
    """
    series, quotes = usable_series(history)
    max_drawdowns = materialize(
        series.with_running(quotes, earlier_peak=preceding_max("price"))
        .withColumn("peak_price", greatest("earlier_peak", "price"))
        .withColumn("drawdown", 1 - col("price") / col("peak_price"))
        .groupBy("currency")
        .agg(
            F.max("drawdown").alias("drawdown"),
            expr(
                "min(struct(-drawdown, dates, peak_price)) FILTER (WHERE drawdown > 0) AS trough"
            ),
        )
        .selectExpr(
            "currency", "drawdown", "trough.peak_price", "trough.dates AS trough_dates"
        )
    )

    # No price before the trough exceeds the peak price, so the first quote to reach it is the peak.
    peak_times = (
        Lookup(max_drawdowns, ["currency"])
        .join(priced_rows(history).select(*QUOTE_KEY, "price"))
        .filter("price >= peak_price")
        .groupBy("currency")
        .agg(
            F.min("dates").alias("peak_dates"),
            expr("min(dates) FILTER (WHERE dates > trough_dates)").alias(
                "recovered_dates"
            ),
        )
    )
    return max_drawdowns.join(peak_times, "currency", "left").select(
        "currency",
        "drawdown",
        "peak_price",
        "peak_dates",
        "trough_dates",
        "recovered_dates",
    )


def betas(history: DataFrame, base: str = BASE_ASSET) -> DataFrame:
    """Compute the beta and correlation of each currency's hourly log returns against ``base``.

    Uses only hours in which both have a return, and requires at least ``MIN_SHARED_HOURS`` of them.
    """
    returns = bar_returns(history, HOUR)
    market = returns.filter(col("currency") == base).selectExpr(
        "bar", "log_return AS base_return"
    )
    slope = try_divide(covar_pop("log_return", "base_return"), var_pop("base_return"))
    return (
        Lookup(materialize(market), ["bar"])
        .join(returns)
        .groupBy("currency")
        .agg(
            count("*").alias("n_hours"),
            when(has_multiple_values("base_return"), slope).alias("beta"),
            correlation("log_return", "base_return").alias("correlation"),
        )
        .filter(col("n_hours") >= MIN_SHARED_HOURS)
    )


def peg_episodes(history: DataFrame) -> DataFrame:
    """Find runs of consecutive quotes outside ``PEG_BAND``, with price range and recovery time.

    Only pegged currencies are included: those with over half of their usable quotes in the band.
    """
    on_peg = col("price").between(*PEG_BAND)
    # Most assets never trade near the peg, so filter them out first to avoid shuffling their rows.
    ever_on_peg = materialize(history.filter(on_peg).select("currency").distinct())
    pegged = materialize(
        usable_quotes(Lookup(ever_on_peg, ["currency"]).join(history, "left_semi"))
        .groupBy("currency")
        .agg((2 * count_if(on_peg) > count("*")).alias("pegged"))
        .filter("pegged")
    )
    series, quotes = usable_series(
        Lookup(pegged, ["currency"]).join(history, "left_semi")
    )
    episodes = series.runs(
        quotes.withColumn("on_peg", on_peg),
        ["on_peg"],
        low_price=(F.min, "price"),
        high_price=(F.max, "price"),
    )
    return episodes.filter("NOT on_peg").selectExpr(
        "currency",
        "run_start AS start_dates",
        "run_end AS end_dates",
        "next_start AS recovered_dates",
        "run_length AS n_quotes",
        "low_price",
        "high_price",
    )


def daily_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily close, day-over-day return and realised volatility."""
    return daily_risk(read_table(spark, data_dir, "price_history"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's maximum drawdown and when the price recovered to its peak."""
    return worst_drawdowns(read_table(spark, data_dir, "price_history"))


def beta_to_bitcoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of each asset's hourly returns against bitcoin."""
    return betas(read_table(spark, data_dir, "price_history"))


def peg_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List depeg events for assets that hold the dollar peg in most of their quotes."""
    return peg_episodes(read_table(spark, data_dir, "price_history"))
