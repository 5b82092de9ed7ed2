"""Publish landed market responses or typed ticks to one topic per asset."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.batches import distinct_ticks
from tickfold.operators.joins import Lookup
from tickfold.operators.messages import encode_messages, with_topic
from tickfold.operators.ranges import consecutive_ranges
from tickfold.operators.snapshots import (
    items_and_rejects,
    parse_snapshots,
    reject_reason,
    select_assets,
)
from tickfold.schemas import DEFAULT_ASSETS, MESSAGE, TOPIC_PREFIX
from tickfold.sinks.messages import publisher_for
from tickfold.sinks.tables import AppendTable, new_write_token, append_to_side_table
from tickfold.sources.messages import MessageLog, MessageTable, scan_messages
from tickfold.sources.snapshots import (
    RESPONSE_IDENTITY,
    Landing,
    empty_responses,
    in_ranges,
    scan_landing,
    with_digest,
)
from tickfold.sources.tables import read_table, spread, table_path
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import cached, resolve_output_dir

# A message table also records each message's lineage. A published message uses its response's
# fetched_at as broker_ts, so that the log's order does not depend on when jobs ran.
PUBLISHED_MESSAGE_SCHEMA = (
    f"{MESSAGE}, snapshot_id bigint, item_index int, collector_id bigint"
)
PUBLISH_ORDER = ("broker_ts", "snapshot_id", "collector_id", "item_index")
BACKFILL_MESSAGE_SCHEMA = f"{MESSAGE}, tick_seq bigint"

TICKS_PER_TASK = 1_000_000


def start_publisher(
    spark: SparkSession,
    source: Landing,
    target: MessageLog,
    job: Job,
    *,
    asset_ids: Sequence[str] | None = DEFAULT_ASSETS,
    prefix: str = TOPIC_PREFIX,
    watchlists: DataFrame | None = None,
) -> StreamingQuery:
    """Publish each quote object in newly landed responses, with all fields, to its asset's topic.

    Only ``asset_ids`` are published (all if ``None``). If ``watchlists`` is given, the asset must
    also be on the watchlist of the response's collector. Bodies that are not JSON arrays go to the
    job's rejects table. A large backlog is published in consecutive ranges of ``fetched_at``, each
    committed separately.
    """
    publisher = publisher_for(spark, with_schema(target, PUBLISHED_MESSAGE_SCHEMA))
    watchlist_lookup = None
    if watchlists is not None:
        entries = watchlists.selectExpr(
            "collector_id", "asset_id AS id", "true AS is_watched"
        )
        watchlist_lookup = Lookup(entries.distinct(), ["collector_id", "id"])

    def split_backlog(backlog: DataFrame) -> Iterator[tuple[str, DataFrame]]:
        if (empty := empty_responses(spark, source)) is not None:
            rejects = AppendTable(
                spark, job.path("rejects"), "snapshot_id bigint, digest bigint"
            )
            empty = rejects.without_stored(with_digest(empty), *RESPONSE_IDENTITY)
            if not empty.isEmpty():
                yield new_write_token(), empty
        yield from in_ranges(source, backlog, "fetched_at")

    def prepare(responses: DataFrame) -> DataFrame:
        timestamped = with_digest(responses).withColumn("broker_ts", col("fetched_at"))
        pending = publisher.unpublished(
            spread(timestamped), "broker_ts", "snapshot_id", "collector_id"
        )
        parsed = select_assets(items_and_rejects(parse_snapshots(pending)), asset_ids)
        if watchlist_lookup:
            parsed = (
                watchlist_lookup.join(parsed, "left")
                .filter("is_watched OR item IS NULL")
                .drop("is_watched")
            )
        return parsed

    def publish(batch: DataFrame, token: str) -> None:
        items = with_topic(batch.filter("item IS NOT NULL"), prefix)
        messages = items.select("topic", col("item").alias("payload"), *PUBLISH_ORDER)
        publisher.write_messages(messages, token, PUBLISH_ORDER)

    pipeline = BatchPipeline(
        publish, prepare, reject_reason(), RESPONSE_IDENTITY, split_backlog
    )
    return start_job(scan_landing(spark, source, streaming=True), job, pipeline)


def backfill_topics(
    ticks: DataFrame, target: MessageLog, rejects_path: str, prefix: str = TOPIC_PREFIX
) -> None:
    """Publish typed ticks in ``tick_seq`` order, in consecutive ranges with one commit each.

    Ticks with a null id cannot be routed to a topic and are written to the rejects table.
    """
    publisher = publisher_for(
        ticks.sparkSession, with_schema(target, BACKFILL_MESSAGE_SCHEMA)
    )

    # Ranges are disjoint, so plan them before writing to avoid deduplicating against each other.
    planned_batches = []
    for seq_range in consecutive_ranges(ticks, "tick_seq", TICKS_PER_TASK):
        backlog = ticks.filter(seq_range.holds("tick_seq"))
        pending = publisher.unpublished(backlog, "tick_seq")
        planned_batches.append(
            (pending, seq_range.n_rows if pending is backlog else None)
        )

    for pending, size_hint in planned_batches:
        token = new_write_token()
        with cached(distinct_ticks(pending)) as deduplicated:
            append_to_side_table(
                deduplicated.filter("id IS NULL"), rejects_path, token, "tick_seq"
            )
            messages = encode_messages(deduplicated.filter("id IS NOT NULL"), prefix)
            timestamped = messages.withColumn(
                "broker_ts", lit(datetime.now(timezone.utc))
            )
            publisher.write_messages(
                timestamped, token, ["broker_ts", "tick_seq"], size_hint
            )


def with_schema(log: MessageLog, schema: str) -> MessageLog:
    """Return a copy of ``log`` with ``schema`` if it is a table, otherwise ``log`` unchanged."""
    return replace(log, schema=schema) if isinstance(log, MessageTable) else log


def publish_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four default assets from every landed response; return the messages."""
    log = _publish_table(spark, data_dir, resolve_output_dir(spark, out_dir, "publish"))
    return _with_string_payload(scan_messages(spark, log), "snapshot_id", "item_index")


def publish_watchlists_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish, for each collector, only the assets on its own watchlist; return the messages."""
    log = _publish_table(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "publish-watchlists"),
        asset_ids=None,
        watchlists=read_table(spark, data_dir, "watchlists"),
    )
    return _with_string_payload(
        scan_messages(spark, log), "snapshot_id", "item_index", "collector_id"
    )


def encode_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Losslessly serialize the stored ticks to JSON and route them to topics; return the messages."""
    folder = resolve_output_dir(spark, out_dir, "refill")
    log = MessageTable(f"{folder}/messages", schema=BACKFILL_MESSAGE_SCHEMA)
    backfill_topics(
        read_table(spark, data_dir, "tick_batches"), log, f"{folder}/rejects"
    )
    return _with_string_payload(scan_messages(spark, log), "tick_seq")


def _publish_table(
    spark: SparkSession, data_dir: str, folder: str, **filters
) -> MessageTable:
    landing = Landing(table_path(data_dir, "market_snapshots"))
    log = MessageTable(f"{folder}/messages", schema=PUBLISHED_MESSAGE_SCHEMA)
    await_queries(start_publisher(spark, landing, log, Job.at(folder), **filters))
    return log


def _with_string_payload(messages: DataFrame, *lineage_cols: str) -> DataFrame:
    return messages.select(*lineage_cols, "topic", col("payload").cast("string"))
