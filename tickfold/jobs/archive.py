"""Long-term archiving of the broker's raw message log, with support for object stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, crc32, isnull, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import utc_date
from tickfold.operators.messages import PARTITION_KEY, payload_bytes
from tickfold.schemas import MESSAGE
from tickfold.sinks.tables import AppendTable
from tickfold.sources.messages import MessageLog, MessageTable, read_messages
from tickfold.sources.tables import table_path
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import resolve_output_dir


def start_archiver(
    spark: SparkSession, source: MessageLog, path: str, job: Job
) -> StreamingQuery:
    """Start a stream that appends raw messages from all topics to the archive at ``path``.

    Neither the archive nor the checkpoint requires atomic renames (see ``tickfold.commits``).
    """
    archive = AppendTable(spark, path, MESSAGE)
    pipeline = BatchPipeline(archive.append_and_count, single_pass=True)
    return start_job(read_messages(spark, source, None), job, pipeline)


def summarize_archive(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the archive by partition and UTC day for reconciliation against the broker.

    ``checksum`` is the sum of the payloads' CRC-32 values. Null payloads contribute nothing to the
    byte count or checksum.
    """
    messages = AppendTable(spark, path, MESSAGE).read()
    return messages.groupBy(
        *PARTITION_KEY, utc_date("broker_ts").alias("broker_day")
    ).agg(
        count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(isnull("payload")).alias("n_null"),
        F.sum(payload_bytes()).alias("n_bytes"),
        zeroifnull(F.sum(crc32("payload"))).alias("checksum"),
    )


def archive_log_to_object_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the raw message log into a long-term archive and return the archive summary."""
    job = Job.at(resolve_output_dir(spark, out_dir, "archive"))
    message_log = MessageTable(table_path(data_dir, "quote_messages"))
    await_queries(start_archiver(spark, message_log, job.path("messages"), job))
    return summarize_archive(spark, job.path("messages"))
