"""Technical indicators consumed by trading bots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from tickfold.functions.clock import HOUR, period_start
from tickfold.operators.quotes import QUOTE_KEY, closes, usable_series
from tickfold.operators.series import previous, running_rank
from tickfold.operators.smoothing import Smoothing, with_smoothed
from tickfold.sources.tables import read_table

FAST_CLOSES = 6
SLOW_CLOSES = 24

# Noise thresholds for the moving average spread and the smoothed move, as fractions of the price.
TREND_TOLERANCE = 1e-9
MIN_MOVEMENT = 1e-12


def moving_average_crossovers(
    history: DataFrame, fast: int = FAST_CLOSES, slow: int = SLOW_CLOSES
) -> DataFrame:
    """Return the hourly closes at which the ``fast``- and ``slow``-period moving averages cross.

    Hours without a close are skipped. The trend is unchanged while the averages are equal within
    ``TREND_TOLERANCE``.
    """
    window = Window.partitionBy("currency").orderBy("bar")
    moving_averages = (
        closes(history, HOUR)
        .withColumns(
            {
                "fast_mean": avg("close").over(window.rowsBetween(1 - fast, 0)),
                "slow_mean": avg("close").over(window.rowsBetween(1 - slow, 0)),
                "n_closes": row_number().over(window),
            }
        )
        .filter(col("n_closes") >= slow)
    )
    spread = col("fast_mean") - col("slow_mean")
    return (
        moving_averages.filter(F.abs(spread) > TREND_TOLERANCE * col("slow_mean"))
        .withColumn("trend", when(spread > 0, "up").otherwise("down"))
        .withColumn("former_trend", lag("trend").over(window))
        .filter("trend != former_trend")
        .select(
            "currency",
            period_start("bar", HOUR).alias("hour_start"),
            "trend",
            col("close").alias("close_price"),
            "fast_mean",
            "slow_mean",
        )
    )


def smoothed_indicators(history: DataFrame) -> DataFrame:
    """Compute ``ema_12``, ``ema_26`` and ``rsi_14`` per valid quote over the asset's full history.

    RSI is the smoothed gain as a percentage of the smoothed absolute price change. It is null for
    the first quote and while the price is nearly flat.
    """
    series, valid_quotes = usable_series(history)
    quotes = series.with_running(
        valid_quotes, position=running_rank(), previous_price=previous("price", "dates")
    )
    change = col("price") - col("previous_price")
    moves = quotes.withColumns(
        {"gain": greatest(change, lit(0.0)), "move": F.abs(change)}
    )
    smoothed = with_smoothed(
        moves,
        "currency",
        "position",
        ema_12=Smoothing("price", 2 / 13),
        ema_26=Smoothing("price", 2 / 27),
        mean_gain=Smoothing("gain", 1 / 14, start=2),
        mean_move=Smoothing("move", 1 / 14, start=2),
    )
    has_movement = col("mean_move") >= MIN_MOVEMENT * col("price")
    rsi = when(has_movement, 100 * try_divide("mean_gain", "mean_move"))
    return smoothed.select(*QUOTE_KEY, "ema_12", "ema_26", rsi.alias("rsi_14"))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly closes at which an asset's fast moving average crosses its slow one."""
    return moving_average_crossovers(read_table(spark, data_dir, "price_history"))


def exponential_price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-quote EMAs and the 14-quote RSI for each quote."""
    return smoothed_indicators(read_table(spark, data_dir, "price_history"))
