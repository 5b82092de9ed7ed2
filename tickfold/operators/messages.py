"""Route, encode and filter the messages of a log with one topic per asset."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, struct

from tickfold.functions.json_text import to_json_exact
from tickfold.operators.joins import Lookup
from tickfold.schemas import SENT_ORDER, TICK_FIELDS, TOPIC_PREFIX

PARTITION_KEY = ("topic", "partition_id")


def topic_of(asset_id_col: str = "id", prefix: str = TOPIC_PREFIX) -> Column:
    """Return the topic name for an asset's quotes."""
    return concat(lit(prefix), asset_id_col)


def with_topic(df: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Add a ``topic`` column derived from each row's ``id``."""
    return df.withColumn("topic", topic_of("id", prefix))


def select_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter messages to the given topics, or keep all if ``topics`` is ``None``."""
    return (
        messages if topics is None else messages.filter(col("topic").isin(list(topics)))
    )


def encode_messages(ticks: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Replace the tick fields with a ``topic`` and a JSON ``payload`` that round-trips them."""
    double_fields = [name for name, dtype in TICK_FIELDS.items() if dtype == "double"]
    payload = to_json_exact(struct(*TICK_FIELDS), double_fields)
    return with_topic(ticks, prefix).withColumn("payload", payload).drop(*TICK_FIELDS)


def with_sent_order(order_by: Sequence[str], messages: DataFrame) -> list[str]:
    """Return ``order_by`` with the publisher's send order, if available, before ``broker_ts``."""
    sort_cols = list(order_by)
    if SENT_ORDER in messages.columns and "broker_ts" in sort_cols:
        sort_cols.insert(sort_cols.index("broker_ts"), SENT_ORDER)
    return sort_cols


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("payload"), lit(0)).cast("long")


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return the ``last_offset`` of each non-empty partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.max("msg_offset").alias("last_offset")
    )


def committed_offsets(commits: DataFrame, consumer: str) -> DataFrame:
    """Return the highest ``last_offset`` that ``consumer`` has committed in each partition."""
    consumer_commits = commits.filter(col("consumer") == consumer)
    return consumer_commits.groupBy(*PARTITION_KEY).agg(
        F.max("last_offset").alias("last_offset")
    )


def unread_after(offsets: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps the messages after their partition's ``last_offset``.

    Partitions without an offset keep all their messages.
    """
    offset_lookup = Lookup(offsets, PARTITION_KEY)
    is_unread = col("last_offset").isNull() | (col("msg_offset") > col("last_offset"))
    return (
        lambda messages: offset_lookup.join(messages, "left")
        .filter(is_unread)
        .drop("last_offset")
    )
