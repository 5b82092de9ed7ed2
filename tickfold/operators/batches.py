"""Row counts, previews and status classification for tick micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

PREVIEW_ROWS = 20

# Batch statuses.
EMPTY = "empty"
WRITTEN = "written"
FAILED = "failed"


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by ``tick_seq``. Duplicates come from redelivered batches."""
    return ticks.dropDuplicates(["tick_seq"])


def null_key_reason(*key_cols: str) -> Column:
    """Return a reject reason naming the first null key column, or null if all keys are present."""
    return coalesce(*(when(col(name).isNull(), f"no_{name}") for name in key_cols))


def count_rows(ticks: DataFrame) -> DataFrame:
    """Count distinct ticks per ``batch_id`` as ``n_rows``, including ticks with null payloads."""
    return ticks.groupBy("batch_id").agg(count_distinct("tick_seq").alias("n_rows"))


def batch_outcomes(counts: DataFrame) -> DataFrame:
    """Build audit rows from ``n_rows`` and ``sink_error``. Empty batches never attempt a write."""
    n_rows = coalesce("n_rows", lit(0))
    error = when(n_rows > 0, col("sink_error"))
    status = when(n_rows == 0, EMPTY).when(error.isNotNull(), FAILED).otherwise(WRITTEN)
    return counts.select(
        "batch_id", n_rows.alias("n_rows"), status.alias("status"), error.alias("error")
    )


def rejected_batches(batch_runs: DataFrame) -> DataFrame:
    """Return the batches rejected by the sink, with their ``sink_error``."""
    return batch_runs.filter(col("sink_error").isNotNull()).select(
        "batch_id", "sink_error"
    )


def preview(
    batch: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows of a batch, sorted by ``order_by``."""
    return batch.orderBy(*order_by).limit(n)
