"""Streaming traffic metrics per topic. Late messages are kept and payloads are never decoded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    period_no,
    period_start,
)
from tickfold.operators.messages import payload_bytes
from tickfold.sinks.periods import PeriodTable
from tickfold.sources.tables import stream_table
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import resolve_output_dir

RATE_WINDOW = HOUR
RATE_SLIDE = 15 * MINUTE
SESSION_GAP = 90 * MINUTE

_RATE_SCHEMA = "topic string, window_start timestamp, n_messages bigint, n_bytes bigint, max_bytes bigint"
_SESSION_SCHEMA = (
    "topic string, first_ts timestamp, last_ts timestamp, n_messages bigint"
)


class TopicRates:
    """Message and byte counts per topic over a sliding window."""

    def __init__(self, spark: SparkSession, job: Job):
        self._job = job
        self._rates = PeriodTable(
            spark, job.path("rates"), _RATE_SCHEMA, "window_start", HOUR
        )

    def start(self, messages_df: DataFrame) -> StreamingQuery:
        """Start the streaming query that updates the window totals."""
        sizes_df = messages_df.select(
            "topic", "broker_ts", payload_bytes().alias("size")
        )
        return start_job(sizes_df, self._job, BatchPipeline(self._update))

    def read(self) -> DataFrame:
        """Return the totals for every non-empty window, including open windows."""
        return self._rates.read()

    def _update(self, batch_df: DataFrame, token: str) -> None:
        # Pre-aggregate per slide interval so only the aggregates are exploded into windows.
        slide_totals_df = batch_df.groupBy(
            "topic", period_no("broker_ts", RATE_SLIDE).alias("slide")
        ).agg(
            count("*").alias("n_messages"),
            F.sum("size").alias("n_bytes"),
            F.max("size").alias("max_bytes"),
        )
        first_slide = col("slide") - (RATE_WINDOW // RATE_SLIDE - 1)
        partial_totals_df = (
            slide_totals_df.withColumn("slide", explode(sequence(first_slide, "slide")))
            .withColumn("window_start", period_start("slide", RATE_SLIDE))
            .drop("slide")
        )
        affected_hours = self._rates.periods_touched_by(partial_totals_df)
        totals_df = (
            self._rates.read(affected_hours)
            .unionByName(partial_totals_df)
            .groupBy("topic", "window_start")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.sum("n_bytes").alias("n_bytes"),
                F.max("max_bytes").alias("max_bytes"),
            )
        )
        self._rates.replace(totals_df, token, affected_hours)


def merge_sessions(sessions_df: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge each topic's sessions that overlap or are at most ``gap`` microseconds apart."""
    topic_window = Window.partitionBy("topic").orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        topic_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_pause", micros_between(prev_max_ts, "first_ts") > gap
        )
        .withColumn("session", count_if("after_pause").over(topic_window))
        .groupBy("topic", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("session")
    )


class FeedSessions:
    """Session windows per topic, separated by inactivity longer than ``gap``.

    Sessions are partitioned by end date, so a batch rewrites only the partitions from ``gap``
    before its earliest message onwards.
    """

    def __init__(self, spark: SparkSession, job: Job, gap: int = SESSION_GAP):
        self._job, self._gap = job, gap
        self._sessions = PeriodTable(
            spark, job.path("sessions"), _SESSION_SCHEMA, "last_ts", DAY
        )

    def start(self, messages_df: DataFrame) -> StreamingQuery:
        """Start the streaming query that updates the sessions."""
        return start_job(
            messages_df.select("topic", "broker_ts"),
            self._job,
            BatchPipeline(self._update),
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open sessions."""
        return self._sessions.read()

    def _update(self, batch_df: DataFrame, token: str) -> None:
        # Messages in the same gap-sized time bucket always share a session. Pre-aggregating
        # by bucket leaves only a few rows per day to sort, even for the busiest topic.
        partial_sessions_df = (
            batch_df.groupBy("topic", period_no("broker_ts", self._gap).alias("period"))
            .agg(
                F.min("broker_ts").alias("first_ts"),
                F.max("broker_ts").alias("last_ts"),
                count("*").alias("n_messages"),
            )
            .drop("period")
        )
        days = self._sessions.periods()
        if days:
            (min_ts_micros,) = batch_df.agg(unix_micros(F.min("broker_ts"))).first()
            days = {day for day in days if day >= (min_ts_micros - self._gap) // DAY}
        merged_df = merge_sessions(
            self._sessions.read(days).unionByName(partial_sessions_df), self._gap
        )
        self._sessions.replace(merged_df, token, days)


def stream_topic_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return message and byte counts per topic over one-hour sliding windows."""
    rates = TopicRates(spark, Job.at(resolve_output_dir(spark, out_dir, "topic-rates")))
    await_queries(rates.start(stream_table(spark, data_dir, "quote_messages")))
    return rates.read()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return each topic's sessions. Feed outages appear as gaps between sessions."""
    sessions = FeedSessions(
        spark, Job.at(resolve_output_dir(spark, out_dir, "feed-sessions"))
    )
    await_queries(sessions.start(stream_table(spark, data_dir, "quote_messages")))
    return sessions.read()
