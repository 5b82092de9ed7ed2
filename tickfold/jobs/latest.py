"""The latest-quote consumer: one document per currency, upserted from a stream.

By default the last tick to arrive wins, and null fields do not overwrite stored values. Ticks
without a currency have no upsert key and are written to the job's rejects table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.batches import (
    FAILED,
    WRITTEN,
    null_key_reason,
    rejected_batches,
)
from tickfold.operators.decoding import decode_messages
from tickfold.operators.joins import Lookup
from tickfold.operators.latest import (
    SET_BY,
    Nulls,
    compare_documents,
    keyed,
    latest_by_key,
)
from tickfold.operators.messages import with_sent_order, select_topics
from tickfold.operators.quotes import to_quotes
from tickfold.schemas import ARRIVAL_ORDER, LATEST_TOPICS, SINK_NAME
from tickfold.sinks.index import Index, KeyedTable, SearchIndex
from tickfold.sinks.tables import new_write_token, append_to_side_table
from tickfold.sources.tables import (
    read_for_parsing,
    read_table,
    read_indexed_documents,
    stream_table,
)
from tickfold.streaming.consumer import (
    Subscription,
    start_consumer,
    stored_log,
    stored_log_after_commits,
)
from tickfold.streaming.runner import (
    BatchPipeline,
    BatchHandler,
    Job,
    start_job,
    await_queries,
)
from tickfold.workspace import resolve_output_dir

# Sort keys for selecting the latest decoded tick: by arrival order or by event time.
TICK_ARRIVAL_ORDER = ("tick_seq",)
TICK_EVENT_TIME_ORDER = ("timestamp", "tick_seq")

# The equivalent sort keys for ticks read from the message log.
MESSAGE_ORDERS = {"arrival": ARRIVAL_ORDER, "event-time": ("timestamp", *ARRIVAL_ORDER)}


def start_latest_job(
    spark: SparkSession,
    subscription: Subscription,
    target: Index,
    job: Job,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    nulls: Nulls = "keep",
) -> StreamingQuery:
    """Start a streaming query that upserts the subscribed messages into ``target``.

    ``order_by`` lists the message columns that determine the latest tick. Put ``timestamp`` first
    to prevent late-arriving ticks from overwriting newer data in a keyed table.
    """
    if "timestamp" in order_by and isinstance(target, SearchIndex):
        raise ValueError(
            "a search index lets the last batch win, so it cannot order by event time"
        )
    passthrough_cols = [name for name in order_by if name != "timestamp"]
    pipeline = BatchPipeline(
        make_upsert_handler(target, order_by, nulls),
        prepare=lambda ticks: to_quotes(
            ticks, *with_sent_order(passthrough_cols, ticks)
        ),
        reject_reason=null_key_reason("currency"),
    )
    return start_consumer(spark, subscription, job, pipeline)


def start_event_time_job(
    ticks: DataFrame, target: KeyedTable, job: Job
) -> StreamingQuery:
    """Upsert a stream of decoded ticks by event time; the latest quote overwrites all fields."""
    pipeline = BatchPipeline(
        make_upsert_handler(target, TICK_EVENT_TIME_ORDER, "overwrite"),
        reject_reason=null_key_reason("currency"),
        identity="tick_seq",
    )
    return start_job(to_quotes(ticks, "tick_seq"), job, pipeline)


def start_quarantining_job(
    ticks: DataFrame, sink_errors: DataFrame, target: Index, job: Job
) -> StreamingQuery:
    """Upsert a stream of decoded ticks, quarantining batches that have a sink error.

    ``sink_errors`` holds the ``sink_error`` per ``batch_id``. Each tick is applied, rejected or
    quarantined, and ``batch_outcomes`` records each ``batch_id`` once, as written or failed.
    """
    error_lookup = Lookup(sink_errors, ["batch_id"])
    has_error = col("sink_error").isNotNull()

    def write_batch(batch: DataFrame, token: str) -> None:
        quarantined = batch.filter(has_error).withColumnRenamed("sink_error", "error")
        append_to_side_table(quarantined, job.path("quarantine"), token, "tick_seq")
        target.upsert(keyed(batch.filter(~has_error)), token, TICK_ARRIVAL_ORDER)
        status = when(has_error, FAILED).otherwise(WRITTEN).alias("status")
        outcomes = batch.select("batch_id", status, col("sink_error").alias("error"))
        append_to_side_table(outcomes, job.path("batch_outcomes"), token, "batch_id")

    pipeline = BatchPipeline(
        write_batch,
        prepare=lambda quotes: error_lookup.join(quotes, "left"),
        reject_reason=when(~has_error, null_key_reason("currency")),
        identity="tick_seq",
    )
    return start_job(to_quotes(ticks, "tick_seq", "batch_id"), job, pipeline)


def make_upsert_handler(
    target: Index, order_by: Sequence[str], nulls: Nulls = "keep"
) -> BatchHandler:
    """Return a batch handler that upserts quotes with a non-null currency."""
    return lambda batch, token: target.upsert(
        keyed(batch), token, with_sent_order(order_by, batch), nulls
    )


def merge_backlog(ticks: DataFrame, target: KeyedTable, rejects_path: str) -> DataFrame:
    """Upsert ``ticks`` in one write; return every document with ``action`` and ``old_price``."""
    quotes = to_quotes(ticks, "tick_seq")
    token = new_write_token()
    old_documents = target.read()
    append_to_side_table(
        quotes.filter("currency IS NULL"), rejects_path, token, "tick_seq"
    )
    target.upsert(keyed(quotes), token, TICK_ARRIVAL_ORDER)
    changes = compare_documents(old_documents, target.read())
    return changes.withColumn("old_price", col("old.price")).drop("old")


def latest_quotes(
    spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Compute each asset's latest quote directly from the log, without writing an index."""
    messages = select_topics(
        read_for_parsing(spark, data_dir, "quote_messages"), topics
    )
    quotes = to_quotes(decode_messages(messages), *ARRIVAL_ORDER)
    return latest_by_key(keyed(quotes), ARRIVAL_ORDER).drop(SET_BY)


def upsert_latest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the four subscribed topics into the latest-quote index; return the index."""
    job, index = _create_job_and_index(spark, out_dir, "latest")
    await_queries(
        start_latest_job(spark, stored_log(data_dir, LATEST_TOPICS), index, job)
    )
    return index.read()


def resume_latest_from_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume from the consumer's committed offsets; return an updated copy of the stored index."""
    job, index = _create_job_and_index(spark, out_dir, "resume-latest")
    index.seed(read_indexed_documents(spark, data_dir))
    subscription = stored_log_after_commits(spark, data_dir, "latest")
    await_queries(start_latest_job(spark, subscription, index, job))
    return index.read()


def upsert_latest_past_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the tick stream into a copy of the index, quarantining failed batches; return it."""
    job, index = _create_job_and_index(spark, out_dir, "latest-past-failures")
    index.seed(read_indexed_documents(spark, data_dir))
    ticks = stream_table(spark, data_dir, "tick_batches")
    sink_errors = rejected_batches(read_table(spark, data_dir, "batch_runs"))
    await_queries(start_quarantining_job(ticks, sink_errors, index, job))
    return index.read()


def latest_by_event_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an index of the latest quotes by event time; return it with each quote's tick_seq."""
    job, index = _create_job_and_index(spark, out_dir, "latest-by-event-time")
    await_queries(
        start_event_time_job(stream_table(spark, data_dir, "tick_batches"), index, job)
    )
    documents = index.read_with_positions("tick_seq bigint")
    return documents.withColumn("tick_seq", col(f"{SET_BY}.price.tick_seq")).drop(
        SET_BY
    )


def merge_latest_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all stored ticks into a copy of the index; report the merge action per document."""
    job, index = _create_job_and_index(spark, out_dir, "merge-latest")
    index.seed(read_indexed_documents(spark, data_dir))
    return merge_backlog(
        read_table(spark, data_dir, "tick_batches"), index, job.path("rejects")
    )


def _create_job_and_index(
    spark: SparkSession, out_dir: str | None, name: str
) -> tuple[Job, KeyedTable]:
    job = Job.at(resolve_output_dir(spark, out_dir, name))
    return job, KeyedTable(spark, job.path(SINK_NAME))
