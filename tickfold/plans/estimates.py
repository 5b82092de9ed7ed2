"""Approximate aggregates from mergeable sketches whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    row_number,
    xxhash64,
)

from tickfold.functions.clock import HOUR, period_start, seconds_between, utc_date
from tickfold.functions.columns import all_not_null
from tickfold.operators.decoding import decode_messages
from tickfold.operators.quotes import QUOTE_KEY, bar_returns
from tickfold.sinks.tables import save_table
from tickfold.sources.tables import read_for_parsing, read_table
from tickfold.workspace import resolve_output_dir

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14

# A topic is hot if it carries at least 1 / HOT_TOPIC_ONE_IN of a day's messages.
HOT_TOPIC_ONE_IN = 100


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Return per-topic quantiles and the exact maximum of ``broker_ts`` minus event time."""
    return (
        decode_messages(messages, {"last_updated": "timestamp"})
        .filter(all_not_null("last_updated"))
        .withColumn("delay", seconds_between("last_updated", "broker_ts"))
        .groupBy("topic")
        .agg(
            count("*").alias("n_messages"),
            *_quantiles("delay", p50_delay=0.5, p95_delay=0.95, p99_delay=0.99),
            F.max("delay").alias("max_delay"),
        )
    )


def return_quantiles(history: DataFrame) -> DataFrame:
    """Estimate quantiles of hourly log returns per UTC day, pooled across all currencies."""
    returns = bar_returns(history, HOUR)
    return returns.groupBy(utc_date(period_start("bar", HOUR)).alias("quote_day")).agg(
        count("*").alias("n_returns"),
        *_quantiles("log_return", p01=0.01, p05=0.05, p50=0.5, p95=0.95, p99=0.99),
    )


def hot_topics(messages: DataFrame) -> DataFrame:
    """Return each UTC day's hot topics (heavy hitters), which need more partitions.

    Per-topic counts combine map-side just as a sketch would, so exact counts are used.
    """
    day = utc_date("broker_ts").alias("broker_day")
    counts = messages.groupBy(day, "topic").count()
    totals = counts.groupBy("broker_day").agg(F.sum("count").alias("day_messages"))
    rank = row_number().over(
        Window.partitionBy("broker_day").orderBy(desc("count"), "topic")
    )
    return (
        counts.withColumn("place", rank)
        .filter(col("place") <= HOT_TOPIC_ONE_IN)
        .join(totals, "broker_day")
        .filter(col("count") * HOT_TOPIC_ONE_IN >= col("day_messages"))
        .selectExpr("broker_day", "topic", "count AS approx_messages", "day_messages")
    )


def daily_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct assets and quotes per UTC day."""
    keyed_rows = history.filter(all_not_null(*QUOTE_KEY))
    return keyed_rows.groupBy(utc_date("dates").alias("day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("currency"), SKETCH_BITS).alias("assets"),
        hll_sketch_agg(xxhash64(*QUOTE_KEY), SKETCH_BITS).alias("quotes"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, weekly (from Monday) and overall distinct count estimates."""
    periods = "stack(3, 'day', day, 'week', date_sub(day, weekday(day)), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{periods} AS (grain, period)")
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("assets")).alias("approx_assets"),
            hll_sketch_estimate(hll_union_agg("quotes")).alias("approx_quotes"),
        )
        .drop("period")
    )


def _quantiles(column: str, **probabilities: float) -> list[Column]:
    """Return one aliased quantile column per keyword, all computed from a single sketch."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[i].alias(name) for i, name in enumerate(probabilities)]


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-topic latency in seconds from a quote's event time to its broker time."""
    return delay_quantiles(read_for_parsing(spark, data_dir, "quote_messages"))


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's market-wide distribution of hourly returns, as a stress indicator."""
    return return_quantiles(read_table(spark, data_dir, "price_history"))


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topics that carry at least one percent of a day's messages."""
    return hot_topics(read_table(spark, data_dir, "quote_messages"))


def approx_distinct_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of the history and use them to estimate distinct assets and quotes."""
    sketches = daily_sketches(read_table(spark, data_dir, "price_history"))
    path = f"{resolve_output_dir(spark, out_dir, 'distinct-counts')}/daily_sketches"
    return distinct_estimates(save_table(sketches, path))
