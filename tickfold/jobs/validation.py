"""Validate responses and messages, and store invalid records with a reject reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickfold.operators.decoding import decode_quotes_with_flags, payload_text
from tickfold.operators.messages import payload_bytes, topic_of
from tickfold.operators.snapshots import check_snapshots, rejected_bodies
from tickfold.schemas import MESSAGE_KEY, TOPIC_PREFIX
from tickfold.sinks.tables import new_write_token, save_table, append_to_side_table
from tickfold.sources.tables import read_for_parsing
from tickfold.workspace import materialize, resolve_output_dir


def find_invalid_messages(messages: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Return malformed or misrouted messages, with the first failed check as ``reason``."""
    reason = (
        when(payload_bytes() == 0, "empty")
        .when(col("unreadable"), "unreadable")
        .when(col("id").isNull(), "no_id")
        .when(col("bad_number"), "bad_number")
        .when(col("bad_time"), "bad_time")
        .when(col("topic") != topic_of("id", prefix), "wrong_topic")
    )
    decoded = decode_quotes_with_flags(messages, payload_text())
    return decoded.select(*messages.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def validate_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every landed response and write the invalid bodies to a rejects table."""
    folder = resolve_output_dir(spark, out_dir, "validate")
    checked = materialize(
        check_snapshots(read_for_parsing(spark, data_dir, "market_snapshots"))
    )
    append_to_side_table(
        rejected_bodies(checked), f"{folder}/rejects", new_write_token(), "snapshot_id"
    )
    return checked.drop("fetched_at", "body")


def reject_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the log's invalid messages, with their original bytes, to a dead-letter table."""
    path = f"{resolve_output_dir(spark, out_dir, 'dead-letters')}/dead_letters"
    dead_letters = save_table(
        find_invalid_messages(read_for_parsing(spark, data_dir, "quote_messages")), path
    )
    return dead_letters.select(*MESSAGE_KEY, "reason", payload_bytes().alias("n_bytes"))
