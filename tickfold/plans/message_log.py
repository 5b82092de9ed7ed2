"""Reports on the broker log: consumer lag, offset gaps, schema drift and quote corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    struct,
)

from tickfold.functions import json_text
from tickfold.functions.clock import utc_date
from tickfold.functions.columns import all_not_null
from tickfold.operators.decoding import decode_messages, flatten, payload_text
from tickfold.operators.joins import Lookup
from tickfold.operators.messages import PARTITION_KEY
from tickfold.operators.quotes import QUOTE_KEY, to_history
from tickfold.operators.series import Series
from tickfold.schemas import ARRIVAL_ORDER, MESSAGE_KEY, TICK_FIELDS
from tickfold.sources.tables import read_for_parsing, read_table


def lag_by_partition(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer's lag for every partition in its commits or in the log.

    Lag is measured from the highest committed offset. Offsets have gaps, so unread messages are
    counted rather than derived from the offsets. The status ``expired`` means the log dropped
    messages before the consumer read them, and ``ahead`` means the commit is past the log's end.
    """
    partition_key = list(PARTITION_KEY)
    messages = messages.select(*ARRIVAL_ORDER)
    committed_offset = F.max("last_offset").alias("committed_offset")
    commits = commits.groupBy("consumer", *partition_key).agg(committed_offset)
    unread = (
        Lookup(commits, partition_key)
        .join(messages)
        .filter("msg_offset > committed_offset")
        .groupBy("consumer", *partition_key)
        .agg(count("*").alias("n_after"), F.min("broker_ts").alias("oldest_after"))
    )
    consumers = commits.agg(collect_set("consumer")).scalar()
    partition_stats = (
        messages.groupBy(*partition_key)
        .agg(
            F.min("msg_offset").alias("start_offset"),
            F.max("msg_offset").alias("end_offset"),
            count("*").alias("n_messages"),
            F.min("broker_ts").alias("oldest"),
        )
        .withColumn("consumer", consumers)
        .withColumn("consumer", explode("consumer"))
    )
    keys = ["consumer", *partition_key]
    return (
        commits.join(unread, keys, "left")
        .join(partition_stats, keys, "full")
        .selectExpr(
            *keys,
            "committed_offset",
            "end_offset",
            "if(committed_offset IS NULL, n_messages, zeroifnull(n_after)) AS n_unread",
            "if(committed_offset IS NULL, oldest, oldest_after) AS oldest_unread_ts",
            """CASE WHEN end_offset IS NULL THEN 'no_log'
                WHEN committed_offset IS NULL THEN 'no_commit'
                WHEN committed_offset < start_offset - 1 THEN 'expired'
                WHEN committed_offset > end_offset THEN 'ahead'
                WHEN n_after > 0 THEN 'behind'
                ELSE 'current' END AS status""",
        )
    )


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges (inclusive) with the adjacent timestamps."""
    series = Series.by_quantiles(messages, PARTITION_KEY, ["msg_offset"])
    lagged = series.with_shifted(
        messages, before=("msg_offset", -1), before_ts=("broker_ts", -1)
    )
    return lagged.filter("msg_offset - 1 > before").selectExpr(
        *PARTITION_KEY,
        "before + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - before - 1 AS n_missing",
        "before_ts",
        "broker_ts AS after_ts",
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages and topics per UTC day, field name and JSON type.

    For duplicate keys in an object, only the last occurrence is counted. Most of a topic's messages
    share one schema, so messages are aggregated by schema before the fields are exploded.
    """
    schema_counts = (
        flatten(messages, json_text.field_types(payload_text()))
        .groupBy(utc_date("broker_ts").alias("broker_day"), "topic", "names", "types")
        .count()
    )
    is_last_occurrence = "array_position(reverse(names), name) = size(names) - place"
    return (
        schema_counts.selectExpr("*", "posexplode(names) AS (place, name)")
        .filter(is_last_occurrence)
        .groupBy(
            "broker_day",
            json_text.marked_text(col("name")).alias("field_name"),
            get("types", "place").alias("json_type"),
        )
        .agg(
            F.sum("count").alias("n_messages"),
            count_distinct("topic").alias("n_topics"),
        )
        .withColumn("declared", col("field_name").isin(*TICK_FIELDS))
    )


def corrected_quotes(messages: DataFrame) -> DataFrame:
    """Return the quotes whose first and last prices in arrival order differ.

    The history stores both prices but not their arrival order, which only the log records.
    """
    ticks = decode_messages(messages)
    price_by_arrival = struct(*ARRIVAL_ORDER, "price")
    return (
        to_history(ticks, *ARRIVAL_ORDER)
        .filter(all_not_null(*QUOTE_KEY, "price"))
        .groupBy(*QUOTE_KEY)
        .agg(
            F.min(price_by_arrival).alias("first"),
            F.max(price_by_arrival).alias("last"),
        )
        .filter("first.price != last.price")
        .selectExpr(
            *QUOTE_KEY,
            "first.price AS first_price",
            "last.price AS corrected_price",
            "first.broker_ts AS first_ts",
            "last.broker_ts AS last_ts",
        )
    )


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages from all topics into typed ticks, one row per message."""
    ticks = decode_messages(read_for_parsing(spark, data_dir, "quote_messages"))
    return ticks.select(*MESSAGE_KEY, *TICK_FIELDS)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unread message count and committed offset status per consumer and partition."""
    messages = read_table(spark, data_dir, "quote_messages")
    commits = read_table(spark, data_dir, "consumer_offsets")
    return lag_by_partition(messages, commits)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing between consecutive messages in a partition."""
    return missing_offsets(read_table(spark, data_dir, "quote_messages"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level payload fields and JSON types observed each day to track schema drift."""
    return profile_fields(read_for_parsing(spark, data_dir, "quote_messages"))


def quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes whose last published price differs from their first."""
    return corrected_quotes(read_for_parsing(spark, data_dir, "quote_messages"))
