"""Maintenance jobs: history compaction, downsampling and tracking of asset renames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tickfold.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    period_no,
    period_start,
    utc_date,
)
from tickfold.functions.columns import all_not_null
from tickfold.functions.numbers import finite_or_null
from tickfold.operators.quotes import QUOTE_KEY, QUOTE_VALUES, priced_rows
from tickfold.operators.series import Series, running_rank
from tickfold.sinks.tables import save_table
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize, resolve_output_dir

FULL_RESOLUTION_DAYS = 2


def compact(history: DataFrame) -> DataFrame:
    """Deduplicate by currency and timestamp, with the original row count as ``n_copies``.

    The history records no arrival order, so the highest price wins, then the highest market cap,
    then the highest volume. NaN and infinities are treated as null, which ranks lowest.
    """
    rank_cols = ("price", "market_cap", "volume")
    top_quote = F.max(struct(*(finite_or_null(name).alias(name) for name in rank_cols)))
    return (
        history.filter(all_not_null(*QUOTE_KEY))
        .groupBy(*QUOTE_KEY)
        .agg(
            *(top_quote[name].alias(name) for name in QUOTE_VALUES),
            count("*").alias("n_copies"),
        )
    )


def thin(
    history: DataFrame, full_resolution_days: int = FULL_RESOLUTION_DAYS
) -> DataFrame:
    """Downsample older history to the last valid quote per currency and hour.

    The latest day and the ``full_resolution_days`` before it keep all valid quotes. ``n_quotes``
    is the number of deduplicated valid quotes that each output row represents.
    """
    priced = priced_rows(history)
    cutoff = period_start(period_no(F.max("dates"), DAY) - full_resolution_days, DAY)
    is_recent = col("dates") >= priced.agg(cutoff).scalar()

    recent = (
        compact(priced.filter(is_recent))
        .drop("n_copies")
        .withColumn("n_quotes", lit(1))
    )
    last_quote = F.max(struct("dates", *QUOTE_VALUES))
    downsampled = (
        compact(priced.filter(~is_recent))
        .groupBy("currency", floor_time("dates", HOUR))
        .agg(last_quote.alias("last"), count("*").alias("n_quotes"))
        .select("currency", "last.*", "n_quotes")
    )
    return downsampled.unionByName(recent)


def asset_directory(ticks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of each asset's symbol and name, versioned by event time."""
    latest_label = F.max(struct("tick_seq", "symbol", "name"))
    observations = (
        ticks.filter(all_not_null("id", "symbol", "name", "last_updated"))
        .groupBy("id", "last_updated")
        .agg(latest_label["symbol"].alias("symbol"), latest_label["name"].alias("name"))
    )
    series = Series.by_quantiles(ticks, ["id"], ["last_updated"])
    runs = materialize(series.runs(observations, ["symbol", "name"]))
    changes = runs.withColumnRenamed("run_start", "last_updated")
    return series.with_running(changes, version_no=running_rank()).selectExpr(
        "id",
        "CAST(version_no AS int)",
        "symbol",
        "name",
        "last_updated AS valid_from",
        "next_start AS valid_to",
    )


def compact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the history with one row per currency and timestamp, partitioned by UTC day."""
    folder = resolve_output_dir(spark, out_dir, "compact")
    history = read_table(spark, data_dir, "price_history")
    save_table(history.filter(~all_not_null(*QUOTE_KEY)), f"{folder}/rejects")
    # Rebalancing splits large day partitions across tasks and avoids a file per task in small ones.
    by_day = (
        compact(history)
        .withColumn("quote_day", utc_date("dates"))
        .hint("rebalance", "quote_day")
        .sortWithinPartitions("quote_day", *QUOTE_KEY)
    )
    return save_table(by_day, f"{folder}/history", ["quote_day"]).drop("quote_day")


def thin_old_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a history with recent days at full resolution and older days downsampled to hourly."""
    path = f"{resolve_output_dir(spark, out_dir, 'thin')}/history"
    return save_table(thin(read_table(spark, data_dir, "price_history")), path)


def asset_name_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history of symbols and names, which both sinks drop, so renames can be traced."""
    path = f"{resolve_output_dir(spark, out_dir, 'asset-directory')}/assets"
    return save_table(
        asset_directory(read_table(spark, data_dir, "tick_batches")), path
    )
