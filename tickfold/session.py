"""Spark session setup for the CLI."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE coalesce small cached micro-batches to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Micro-batches repeat the same plans, whose generated classes exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default settings, overridden by ``settings``.

    The defaults only affect performance and display; job results do not depend on them.
    """
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the tasks per stage: the larger of shuffle partitions and default parallelism."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def required_shuffle_tasks(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int | None:
    """Return the shuffle task count needed to keep the mean task size within ``rows_per_task``.

    Return None if Spark's default partitioning is sufficient. Spark never exceeds the configured
    shuffle partitions on its own, and may coalesce them down to one per core.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = math.ceil(n_rows / rows_per_task)
    if min_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(min_tasks, task_count(spark))
