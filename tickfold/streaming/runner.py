"""Run streaming jobs with foreachBatch and audit each micro-batch."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from contextlib import suppress
from dataclasses import dataclass
from typing import Literal

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tickfold.folder import Folder
from tickfold.operators.batches import EMPTY, FAILED, WRITTEN
from tickfold.sinks.audit import AuditTrail
from tickfold.sinks.tables import append_to_side_table
from tickfold.workspace import cached

log = logging.getLogger(__name__)

# Receives a non-empty batch and an idempotency token that is stable across replays.
BatchHandler = Callable[[DataFrame, str], int | None]


@dataclass(frozen=True)
class Job:
    """Storage locations, trigger interval and error policy for a streaming job.

    ``records`` is the base directory for the audit trail, rejects, quarantine and state.
    ``every`` is a processing-time trigger interval such as ``"5 minutes"``; if unset, the job
    processes the available data and stops. A failed write stops the job unless ``on_error`` is
    ``"quarantine"``, which quarantines the batch and continues.
    """

    checkpoint: str
    records: str
    every: str | None = None
    on_error: Literal["fail", "quarantine"] = "fail"

    def __post_init__(self) -> None:
        if self.on_error not in ("fail", "quarantine"):
            raise ValueError(
                f"on_error must be 'fail' or 'quarantine', not {self.on_error!r}"
            )

    @classmethod
    def at(cls, folder: str, **options: str | None) -> "Job":
        """Create a job that stores its checkpoint and datasets under ``folder``."""
        return cls(f"{folder}/checkpoint", str(folder), **options)

    def path(self, name: str) -> str:
        """Return the path of a job dataset, such as ``rejects`` or ``quarantine``."""
        return f"{self.records}/{name}"

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint has been used before."""
        return bool(Folder(spark, self.checkpoint).names())

    def audit(self, spark: SparkSession) -> AuditTrail:
        """Return the job's audit trail."""
        return AuditTrail(spark, self.path("audit"))


@dataclass(frozen=True)
class BatchPipeline:
    """Processing steps applied to each micro-batch.

    ``prepare`` runs first and its result is cached, so the source is read once. Rows for which
    ``reject_reason`` is not null are copied to the rejects table; the handler still receives them.
    ``identity`` lists the key columns used to deduplicate redelivered rows in that table.
    ``split`` divides a batch that may be too large to cache into named chunks, processed in order.

    A ``single_pass`` handler reads its batch once, returns the row count, and writes nothing for
    an empty batch. Its batch is cached only if reject or quarantine handling may also need it.
    """

    handler: BatchHandler
    prepare: Callable[[DataFrame], DataFrame] | None = None
    reject_reason: Column | None = None
    identity: str | Sequence[str] = ()
    split: Callable[[DataFrame], Iterable[tuple[str, DataFrame]]] | None = None
    single_pass: bool = False


def start_job(
    stream_df: DataFrame, job: Job, pipeline: BatchPipeline
) -> StreamingQuery:
    """Start the streaming query. Each batch is committed only after it has been processed."""
    trigger = {"processingTime": job.every} if job.every else {"availableNow": True}
    query_id: Future[str] = Future()

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        # Batch ids restart with every new checkpoint; the query id keeps tokens unique.
        token = f"{query_id.result()}-{batch_id}"
        if pipeline.split is None:
            process_batch(rows, batch_id, token, job, pipeline)
            return
        for name, chunk_df in pipeline.split(rows):
            process_batch(chunk_df, batch_id, f"{token}-{name}", job, pipeline)

    writer = stream_df.writeStream.option("checkpointLocation", job.checkpoint).trigger(
        **trigger
    )
    query = writer.foreachBatch(on_batch).start()
    query_id.set_result(query.id)
    return query


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first error, if any."""
    failures = []
    try:
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as failure:
                failures.append(failure)
    finally:
        for query in queries:
            query.stop()
    if failures:
        raise failures[0]


def process_batch(
    rows: DataFrame, batch_id: int, token: str, job: Job, pipeline: BatchPipeline
) -> None:
    """Run the handler on a non-empty batch and record the outcome in the audit trail.

    Only handler failures are quarantined. A batch that cannot be read always stops the job.
    """
    audit = job.audit(rows.sparkSession)
    prepared_df = pipeline.prepare(rows) if pipeline.prepare else rows
    if (
        pipeline.single_pass
        and pipeline.reject_reason is None
        and job.on_error == "fail"
    ):
        _process_batch_uncached(prepared_df, batch_id, token, audit, pipeline.handler)
        return
    reason = lit(None) if pipeline.reject_reason is None else pipeline.reject_reason
    n_rows, handler_called = None, False
    with cached(prepared_df) as batch_df:
        try:
            n_rows, n_rejects = batch_df.agg(count("*"), count(reason)).first()
            if n_rejects:
                rejects_df = batch_df.withColumn("reason", reason).filter(
                    "reason IS NOT NULL"
                )
                append_to_side_table(
                    rejects_df, job.path("rejects"), token, pipeline.identity
                )
            if n_rows:
                handler_called = True
                pipeline.handler(batch_df, token)
        except Exception as error:
            log.error("batch %d failed: %s", batch_id, error)
            audit.write_audit(batch_id, n_rows, FAILED, str(error))
            if job.on_error == "fail" or not handler_called:
                raise
            quarantine_df = batch_df.filter(reason.isNull()).withColumn(
                "error", lit(str(error))
            )
            if "batch_id" not in quarantine_df.columns:
                quarantine_df = quarantine_df.withColumn(
                    "batch_id", lit(batch_id).cast("long")
                )
            append_to_side_table(
                quarantine_df, job.path("quarantine"), token, pipeline.identity
            )
        else:
            log.info("batch %d: %d rows, %d rejects", batch_id, n_rows, n_rejects)
            audit.write_audit(batch_id, n_rows, WRITTEN if n_rows else EMPTY)


def _process_batch_uncached(
    batch_df: DataFrame,
    batch_id: int,
    token: str,
    audit: AuditTrail,
    handler: BatchHandler,
) -> None:
    """Run the handler and audit its row count. On failure, count the batch if it is readable."""
    n_rows = None
    try:
        n_rows = handler(batch_df, token)
    except Exception as error:
        log.error("batch %d failed: %s", batch_id, error)
        with suppress(Exception):
            n_rows = batch_df.count()
        audit.write_audit(batch_id, n_rows, FAILED, str(error))
        raise
    log.info("batch %d: %d rows, 0 rejects", batch_id, n_rows)
    audit.write_audit(batch_id, n_rows, WRITTEN if n_rows else EMPTY)
