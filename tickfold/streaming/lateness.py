"""A watermark that routes late ticks to a separate table instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import HOUR
from tickfold.operators.batches import distinct_ticks
from tickfold.operators.joins import Lookup
from tickfold.operators.series import Series, preceding_max
from tickfold.schemas import TABLES
from tickfold.sinks.tables import RevisableTable, VersionedTable
from tickfold.sources.tables import stream_table
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import materialize, resolve_output_dir

ALLOWED_LATENESS = HOUR


def compute_batch_watermarks(
    ticks: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Return each batch's max ``last_updated`` and its watermark (``limit_ts``) from earlier batches."""
    max_event_times = ticks.groupBy("batch_id").agg(
        F.max("last_updated").alias("last_updated")
    )
    batches = Series.by_number("batch_id").with_running(
        max_event_times, seen=preceding_max("last_updated")
    )
    watermark = timestamp_micros(unix_micros("seen") - lateness)
    return batches.select("batch_id", "last_updated", watermark.alias("limit_ts"))


class LateTickRouter:
    """Splits a tick stream into the ``timely`` and ``late`` tables.

    The watermark advances by the ticks' own ``batch_id``, so it is independent of micro-batch
    boundaries and restarts. If an earlier batch arrives after later ones and advances their
    watermarks, their ticks are reclassified.
    """

    def __init__(self, spark: SparkSession, job: Job, lateness: int = ALLOWED_LATENESS):
        self._job, self._lateness = job, lateness
        tick_schema = TABLES["tick_batches"]
        self.timely = RevisableTable(spark, job.path("timely"), tick_schema, "tick_seq")
        late_tick_schema = f"{tick_schema}, limit_ts timestamp"
        self.late = RevisableTable(
            spark, job.path("late"), late_tick_schema, "tick_seq"
        )
        self._limits = VersionedTable(
            spark,
            job.path("limits"),
            "batch_id bigint, last_updated timestamp, limit_ts timestamp",
        )

    def start(self, ticks: DataFrame) -> StreamingQuery:
        """Start the streaming query over decoded ticks."""
        return start_job(ticks, self._job, BatchPipeline(self._update, distinct_ticks))

    def _update(self, batch: DataFrame, token: str) -> None:
        # Watermarks are committed last, so a replayed batch starts from the same watermarks.
        if self._limits.holds(token):
            return
        event_times = self._limits.read().unionByName(batch, allowMissingColumns=True)
        watermarks = materialize(compute_batch_watermarks(event_times, self._lateness))
        ticks = self.late.without_stored(
            self.timely.without_stored(batch, "tick_seq"), "tick_seq"
        )
        to_reprocess = self._ticks_under_risen(watermarks)
        if to_reprocess is not None:
            ticks = materialize(ticks.unionByName(to_reprocess))

        watermarked_ticks = Lookup(watermarks.drop("last_updated"), ["batch_id"]).join(
            ticks
        )
        is_late = expr("(last_updated < limit_ts) IS TRUE")
        # Watermarks only advance, so ticks only move to the late table. Write there before retracting.
        for table, condition in ((self.late, is_late), (self.timely, ~is_late)):
            if to_reprocess is None:
                table.append(watermarked_ticks.filter(condition), token)
            else:
                table.revise(
                    watermarked_ticks.filter(condition),
                    token,
                    judged_again=to_reprocess,
                )
        self._limits.replace(watermarks, token)

    def _ticks_under_risen(self, watermarks: DataFrame) -> DataFrame | None:
        """Return the stored ticks of batches whose watermark advanced, or None if none did."""
        if not self._limits.tokens():
            return None
        stored = self._limits.read().drop("last_updated")
        changed_batches = materialize(
            stored.subtract(watermarks.select(stored.columns)).select("batch_id")
        )
        if changed_batches.isEmpty():
            return None
        timely, late = (
            table.read_around(changed_batches, "batch_id")
            for table in (self.timely, self.late)
        )
        ticks = timely.unionByName(late.drop("limit_ts"))
        return materialize(
            Lookup(changed_batches, ["batch_id"]).join(ticks, "left_semi")
        )


def stream_divert_late_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Separate on-time ticks from those over an hour late and return the late ticks."""
    router = LateTickRouter(
        spark, Job.at(resolve_output_dir(spark, out_dir, "lateness"))
    )
    await_queries(router.start(stream_table(spark, data_dir, "tick_batches")))
    late_ticks = router.late.read()
    return late_ticks.selectExpr(
        "tick_seq", "batch_id", "id AS currency", "last_updated", "limit_ts"
    )
