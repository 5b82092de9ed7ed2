"""Reports on the micro-batches delivered to the sinks and the arrival order of their ticks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tickfold.functions.clock import seconds_between
from tickfold.functions.columns import all_not_null
from tickfold.operators.batches import (
    PREVIEW_ROWS,
    batch_outcomes,
    count_rows,
    distinct_ticks,
)
from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import to_history
from tickfold.operators.series import Series, preceding_max
from tickfold.sinks.tables import save_table
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize, resolve_output_dir

# Hash buckets per requested row. More buckets than rows keep each batch's tick_seq bound tight.
LANES_PER_ROW = 3


def first_ticks(ticks: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` ticks of each batch in arrival order, with a 1-based ``row_no``.

    Deduplicating up front would shuffle every tick. Instead, each batch is bucketed by a hash of
    ``tick_seq``. The bucket minimums are distinct, so the ``n_rows``-th smallest is an upper bound
    on the requested ticks, and only the few ticks up to that bound are shuffled.
    """
    row_no = row_number().over(Window.partitionBy("batch_id").orderBy("tick_seq"))
    bucket = pmod(xxhash64("tick_seq"), lit(LANES_PER_ROW * n_rows))
    bounds = materialize(
        ticks.groupBy("batch_id", bucket)
        .agg(F.min("tick_seq").alias("tick_seq"))
        .withColumn("row_no", row_no)
        .filter(col("row_no") == n_rows)
        .selectExpr("batch_id", "tick_seq AS bound")
    )
    with_bounds = Lookup(bounds, ["batch_id"]).join(ticks, "left")
    candidates = distinct_ticks(
        with_bounds.filter("bound IS NULL OR tick_seq <= bound")
    )
    first_rows = candidates.withColumn("row_no", row_no).filter(col("row_no") <= n_rows)
    return to_history(first_rows, "batch_id", "row_no", "tick_seq")


def count_late_ticks(ticks: DataFrame) -> DataFrame:
    """Count each asset's late and repeated ticks and report its maximum lateness.

    Ticks without an event time are ignored. A tick is late if an earlier arrival has a later event
    time, and repeated if one has the same event time. It can be both. A late tick overwrites newer
    data in an index that is updated in arrival order.
    """
    timestamped = ticks.filter(all_not_null("id", "last_updated"))
    arrivals = Series.by_quantiles(timestamped, ["id"], ["tick_seq"])
    ticks = timestamped.select("id", "tick_seq", "last_updated").distinct()
    lateness = seconds_between("last_updated", "newest")
    return (
        arrivals.with_running(ticks, newest=preceding_max("last_updated"))
        .withColumn("late_seconds", when(lateness > 0, lateness))
        .groupBy(col("id").alias("currency"))
        .agg(
            count("*").alias("n_ticks"),
            count("late_seconds").alias("n_late"),
            (count("*") - count_distinct("last_updated")).alias("n_repeated"),
            F.max("late_seconds").alias("max_late_seconds"),
        )
    )


def audit_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return an audit table with each batch's row count and outcome."""
    counts = count_rows(read_table(spark, data_dir, "tick_batches"))
    runs = read_table(spark, data_dir, "batch_runs")
    outcomes = batch_outcomes(counts.join(runs, "batch_id", "full"))
    return save_table(outcomes, f"{resolve_output_dir(spark, out_dir, 'audit')}/audit")


def preview_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of each batch, mapped to the price history schema."""
    return first_ticks(read_table(spark, data_dir, "tick_batches"))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per asset, the ticks that arrived out of order or with a duplicate event time."""
    return count_late_ticks(read_table(spark, data_dir, "tick_batches"))
