"""Compute a consensus price per asset and poll across collectors, and record the outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tickfold.functions.clock import POLL_INTERVAL, floor_time
from tickfold.functions.numbers import is_positive, log_ratio
from tickfold.operators.cuts import frequent_keys
from tickfold.operators.decoding import decode_quotes
from tickfold.operators.joins import Lookup
from tickfold.operators.medians import exact_medians
from tickfold.operators.series import SLICES_PER_TASK
from tickfold.operators.snapshots import explode_snapshots, parse_snapshots
from tickfold.session import task_count
from tickfold.sinks.tables import save_table
from tickfold.sources.tables import read_for_parsing
from tickfold.workspace import materialize, resolve_output_dir

# A price is an outlier if its absolute log ratio to the median exceeds this threshold.
TOLERANCE = 0.01

_POLL_KEYS = ["currency", "slot_start"]


def get_latest_collector_prices(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid ``price`` per collector, asset and five-minute window."""
    items = explode_snapshots(parse_snapshots(snapshots))
    quotes = decode_quotes(items, "item", {"id": "string", "current_price": "double"})
    latest = F.max(struct("fetched_at", "snapshot_id", "item_index", "current_price"))
    slot_start = floor_time("fetched_at", POLL_INTERVAL).alias("slot_start")
    return (
        quotes.filter(isnotnull("id") & is_positive("current_price"))
        .groupBy(col("id").alias("currency"), slot_start, "collector_id")
        .agg(
            latest["snapshot_id"].alias("snapshot_id"),
            latest["current_price"].alias("price"),
        )
    )


def write_consensus_prices(
    prices: DataFrame, out_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Write each poll's median to the ``prices`` table and its outliers to ``dissent``.

    A poll's status is ``single`` if it has one price, ``agreed`` if fewer than half are outliers,
    and ``disputed`` otherwise. Medians are exact, but no single task holds all rows of a skewed
    key. Returns the saved ``prices`` table.
    """

    def is_outlier(price_col: str) -> Column:
        return F.abs(log_ratio(price_col, "median_price")) > tolerance

    prices = materialize(prices)
    is_hot_key = frequent_keys(
        prices, _POLL_KEYS, SLICES_PER_TASK * task_count(prices.sparkSession)
    )
    medians = exact_medians(
        prices, _POLL_KEYS, "price", is_large=is_hot_key, with_extremes=True
    )
    medians = materialize(
        medians.toDF(*_POLL_KEYS, "n_votes", "median_price", "least", "greatest")
    )

    # A poll can only have outliers if its minimum or maximum is one. A ratio that underflows to 0
    # has a null logarithm and says nothing about the prices in between, so keep those polls too.
    candidates = medians.filter(
        coalesce(is_outlier("least") | is_outlier("greatest"), lit(True))
    )
    joined = Lookup(candidates.select(*_POLL_KEYS, "median_price"), _POLL_KEYS).join(
        prices
    )
    outliers = save_table(joined.filter(is_outlier("price")), f"{out_dir}/dissent")

    status = when(col("n_votes") == 1, "single")
    status = status.when(expr("2 * n_dissenting < n_votes"), "agreed").otherwise(
        "disputed"
    )
    outlier_counts = outliers.groupBy(_POLL_KEYS).agg(count("*").alias("n_dissenting"))
    polls = (
        medians.drop("least", "greatest")
        .join(outlier_counts, _POLL_KEYS, "left")
        .fillna(0, "n_dissenting")
    )
    return save_table(polls.withColumn("status", status), f"{out_dir}/prices")


def consensus_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate collector responses into one price per asset and poll, and save the outliers."""
    prices = get_latest_collector_prices(
        read_for_parsing(spark, data_dir, "market_snapshots")
    )
    return write_consensus_prices(
        prices, resolve_output_dir(spark, out_dir, "consensus")
    )
