"""Migrate the message log and its consumer offsets to a log with one partition per topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from tickfold.operators.joins import Lookup
from tickfold.operators.ranges import consecutive_ranges
from tickfold.schemas import MESSAGE
from tickfold.sinks.messages import TablePublisher
from tickfold.sinks.tables import new_write_token, save_table
from tickfold.sources.messages import RECORDS_PER_TASK, MessageTable, scan_messages
from tickfold.sources.tables import read_table
from tickfold.workspace import resolve_output_dir

CONSUMERS = ("history", "latest")

MIGRATED_MESSAGE_SCHEMA = f"{MESSAGE}, old_partition_id bigint, old_offset bigint"

_SOURCE_ORDER = ("broker_ts", "old_partition_id", "old_offset")


def migrate_log(messages: DataFrame, path: str) -> DataFrame:
    """Copy missing messages to partition 0 of their topic in the log at ``path``; return the log.

    A large log is migrated in ascending ranges of ``broker_ts``, so a retry resumes where the
    previous attempt stopped.
    """
    log = MessageTable(path, schema=MIGRATED_MESSAGE_SCHEMA)
    publisher = TablePublisher(messages.sparkSession, log)
    source = messages.withColumnsRenamed(
        {"partition_id": "old_partition_id", "msg_offset": "old_offset"}
    )
    for ts_range in consecutive_ranges(source, "broker_ts", RECORDS_PER_TASK):
        pending = publisher.unpublished(
            source.filter(ts_range.holds("broker_ts")), *_SOURCE_ORDER, "topic"
        )
        publisher.write_messages(pending, new_write_token(), _SOURCE_ORDER)
    return scan_messages(messages.sparkSession, log)


def migrate(
    messages: DataFrame,
    commits: DataFrame,
    folder: str,
    consumers: Sequence[str] = CONSUMERS,
) -> DataFrame:
    """Write the new log under ``folder``, and only then the translated consumer checkpoints.

    A consumer resumes each topic at its first unread message, so delivery is at least once: no
    message is skipped, but some may be redelivered. Returns each message's old and new position,
    and its state per consumer: ``done``, ``again`` or ``unread``.
    """
    migrated = _with_consumed_flags(
        migrate_log(messages, f"{folder}/messages"), commits, consumers
    )
    last_offsets = migrated.groupBy("topic").agg(*map(_last_consumed_offset, consumers))
    checkpoints = save_table(
        last_offsets.unpivot(
            "topic", list(consumers), "consumer", "last_offset"
        ).withColumns(
            {"partition_id": lit(0).cast("long"), "committed_at": current_timestamp()}
        ),
        f"{folder}/offsets",
    )
    offset_lookup = Lookup(
        _pivot_committed_offsets(checkpoints, consumers), ["topic", "partition_id"]
    )
    return offset_lookup.join(migrated).select(
        "topic",
        col("old_partition_id").alias("partition_id"),
        col("old_offset").alias("msg_offset"),
        col("msg_offset").alias("new_offset"),
        *map(_state, consumers),
    )


def migrate_log_and_checkpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each topic's partitions into a new log and translate both consumers' checkpoints."""
    messages = read_table(spark, data_dir, "quote_messages")
    commits = read_table(spark, data_dir, "consumer_offsets")
    return migrate(messages, commits, resolve_output_dir(spark, out_dir, "migration"))


def _pivot_committed_offsets(commits: DataFrame, consumers: Sequence[str]) -> DataFrame:
    """Return each consumer's highest committed offset per partition as ``<consumer>_offset``."""
    max_offsets = (
        F.max(when(col("consumer") == name, col("last_offset"))).alias(f"{name}_offset")
        for name in consumers
    )
    return commits.groupBy("topic", "partition_id").agg(*max_offsets)


def _with_consumed_flags(
    migrated: DataFrame, commits: DataFrame, consumers: Sequence[str]
) -> DataFrame:
    offsets = _pivot_committed_offsets(commits, consumers).withColumnRenamed(
        "partition_id", "old_partition_id"
    )
    consumed_flags = (
        (col("old_offset") <= col(f"{name}_offset"))
        .eqNullSafe(True)
        .alias(f"{name}_read")
        for name in consumers
    )
    joined = Lookup(offsets, ["topic", "old_partition_id"]).join(
        migrated.drop("payload"), "left"
    )
    return joined.select(
        "topic", "partition_id", "msg_offset", *_SOURCE_ORDER, *consumed_flags
    )


def _last_consumed_offset(consumer: str) -> Column:
    first_unread = F.min(when(~col(f"{consumer}_read"), col("msg_offset")))
    return coalesce(first_unread - 1, F.max("msg_offset")).alias(consumer)


def _state(consumer: str) -> Column:
    when_committed = when(col("msg_offset") <= col(f"{consumer}_offset"), "done")
    state = when_committed.when(col(f"{consumer}_read"), "again").otherwise("unread")
    return state.alias(f"{consumer}_state")
