"""Collector monitoring reports: polling gaps, response freshness and completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from tickfold.functions.clock import (
    POLL_INTERVAL,
    period_no,
    period_start,
    seconds_between,
)
from tickfold.operators.joins import Lookup
from tickfold.operators.snapshots import (
    check_snapshots,
    explode_snapshots,
    has_elements,
    parse_snapshots,
    select_assets,
)
from tickfold.sources.tables import read_for_parsing, read_table
from tickfold.workspace import materialize

# Error code returned by the market API when a collector exceeds its rate limit.
RATE_LIMITED = 429


def polling_gaps(snapshots: DataFrame) -> DataFrame:
    """Find each collector's runs of polling slots with no valid response (a non-empty JSON array).

    The schedule spans all responses from all collectors, so leading and trailing gaps are included.
    Gaps are derived from a collector's valid slots, without generating rows for the empty ones.
    """
    slot = period_no("fetched_at", POLL_INTERVAL)
    first_slot, last_slot = (
        snapshots.agg(agg_fn(slot)).scalar() for agg_fn in (F.min, F.max)
    )
    polls = snapshots.select(
        "collector_id", slot.alias("slot"), has_elements("body").alias("good")
    )

    # A valid sentinel slot just past the end of the schedule closes each collector's trailing gap.
    closing = polls.select(
        "collector_id", (last_slot + 1).alias("slot"), lit(True).alias("good")
    )
    slots = (
        polls.unionByName(closing)
        .groupBy("collector_id", "slot")
        .agg(bool_or("good").alias("good"), count("*").alias("n_responses"))
    )
    window = Window.partitionBy("collector_id").orderBy("slot")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        slots.withColumn("last_good", expr("max(if(good, slot, NULL))").over(window))
        .withColumn("start", coalesce(col("last_good") + 1, first_slot))
        .groupBy("collector_id", "start")
        .agg(
            F.max("slot").alias("end"),
            expr("sum(if(good, 0, n_responses)) AS n_bad_responses"),
        )
        .filter("start < end")
        .select(
            "collector_id",
            period_start("start", POLL_INTERVAL).alias("gap_start"),
            period_start("end", POLL_INTERVAL).alias("gap_end"),
            (col("end") - col("start")).alias("n_slots"),
            "n_bad_responses",
        )
    )


def count_responses(snapshots: DataFrame) -> DataFrame:
    """Return each collector's response counts by outcome and the time of its last valid response.

    The counts sum to ``n_responses``. ``n_other`` counts non-array JSON bodies with no error code.
    """
    status = col("status")
    return (
        check_snapshots(snapshots)
        .groupBy("collector_id")
        .agg(
            count("*").alias("n_responses"),
            count_if(status == "ok").alias("n_good"),
            count_if(col("error_code") == RATE_LIMITED).alias("n_rate_limited"),
            count_if(col("error_code") != RATE_LIMITED).alias("n_service_errors"),
            count_if(status.isin("blank", "not_json")).alias("n_broken"),
            count_if(status == "empty").alias("n_empty"),
            count_if((status == "not_array") & isnull("error_code")).alias("n_other"),
            F.max(when(status == "ok", col("fetched_at"))).alias("last_good_at"),
        )
    )


def find_duplicate_responses(snapshots: DataFrame) -> DataFrame:
    """Find duplicate valid responses by collector and body, and link each to its first occurrence.

    A duplicate 0 seconds later was ingested twice; one minutes later was served from a cache. Only
    a hash of each body is shuffled.
    """
    key_cols = ["collector_id", "digest"]
    valid_snapshots = snapshots.filter(has_elements("body"))
    digests = materialize(
        valid_snapshots.withColumn("digest", sha2("body", 256)).drop("body")
    )
    first_occurrences = materialize(
        digests.groupBy(key_cols)
        .agg(
            F.min(struct("fetched_at", "snapshot_id")).alias("first"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr(
            *key_cols,
            "first.snapshot_id AS first_snapshot_id",
            "first.fetched_at AS since"
        )
    )
    return (
        Lookup(first_occurrences, key_cols)
        .join(digests)
        .filter("snapshot_id != first_snapshot_id")
        .withColumn("seconds_later", seconds_between("since", "fetched_at"))
        .select(
            "snapshot_id",
            "collector_id",
            "fetched_at",
            "first_snapshot_id",
            "seconds_later",
        )
    )


def count_asset_occurrences(snapshots: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count each collector's responses containing each watched asset, with the last fetch time.

    The API silently omits unknown ids, so a misspelt or delisted id raises no error.
    """
    join_keys = ["collector_id", "asset_id"]
    assets = select_assets(explode_snapshots(parse_snapshots(snapshots)), None)
    occurrences = assets.groupBy("collector_id", col("id").alias("asset_id")).agg(
        count_distinct("snapshot_id").alias("n_responses"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    watched_assets = watchlists.select(join_keys).distinct()
    return watched_assets.join(occurrences, join_keys, "left").fillna(
        {"n_responses": 0}
    )


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of five-minute slots in which a collector ingested no valid response."""
    return polling_gaps(read_for_parsing(spark, data_dir, "market_snapshots"))


def collector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each collector's responses by outcome to tell rate limiting from connection errors."""
    return count_responses(read_for_parsing(spark, data_dir, "market_snapshots"))


def repeated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate responses caused by repeated ingestion or caching."""
    return find_duplicate_responses(
        read_for_parsing(spark, data_dir, "market_snapshots")
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses containing each watched asset to detect misspelt and delisted ids."""
    snapshots = read_for_parsing(spark, data_dir, "market_snapshots")
    return count_asset_occurrences(snapshots, read_table(spark, data_dir, "watchlists"))
