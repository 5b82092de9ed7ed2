"""Jobs that write to both sinks: the scheduled pipeline and the single-consumer fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tickfold.jobs.history import History, start_history_job
from tickfold.jobs.latest import start_latest_job, make_upsert_handler
from tickfold.jobs.publish import (
    PUBLISH_ORDER,
    PUBLISHED_MESSAGE_SCHEMA,
    start_publisher,
    with_schema,
)
from tickfold.operators.batches import null_key_reason
from tickfold.operators.messages import with_sent_order
from tickfold.operators.quotes import to_quotes
from tickfold.schemas import (
    ARRIVAL_ORDER,
    BASE_ASSET,
    DEFAULT_ASSETS,
    HISTORY,
    TOPIC_PREFIX,
)
from tickfold.sinks.index import Index, KeyedTable
from tickfold.sinks.tables import AppendTable
from tickfold.sources.messages import MessageLog, MessageTable
from tickfold.sources.snapshots import Landing
from tickfold.sources.tables import table_path
from tickfold.streaming.consumer import Subscription, start_consumer, stored_log
from tickfold.streaming.runner import BatchPipeline, Job, await_queries
from tickfold.workspace import resolve_output_dir


def run_pipeline(
    spark: SparkSession,
    source: Landing,
    log: MessageLog,
    history: History,
    index: Index,
    jobs_dir: str,
    *,
    asset_ids: Sequence[str] = DEFAULT_ASSETS,
    history_ids: Sequence[str] = (BASE_ASSET,),
    prefix: str = TOPIC_PREFIX,
) -> None:
    """Publish landed responses, run both consumers until they catch up, then stop.

    Each of the three steps has its own checkpoint under ``jobs_dir``, so the pipeline can be
    scheduled every five minutes and retried after any failure. A failure in one consumer does not
    block the other.
    """
    log = with_schema(log, PUBLISHED_MESSAGE_SCHEMA)
    publish_job, history_job, latest_job = (
        Job.at(f"{jobs_dir}/{step}") for step in ("publish", "history", "latest")
    )
    await_queries(
        start_publisher(
            spark, source, log, publish_job, asset_ids=asset_ids, prefix=prefix
        )
    )

    def subscribe_to(ids: Sequence[str]) -> Subscription:
        return Subscription(log, [prefix + asset for asset in ids])

    order = PUBLISH_ORDER if isinstance(log, MessageTable) else ARRIVAL_ORDER
    await_queries(
        start_history_job(
            spark, subscribe_to(history_ids), history, history_job, preview_rows=0
        ),
        start_latest_job(spark, subscribe_to(asset_ids), index, latest_job, order),
    )


def start_fan_out(
    spark: SparkSession,
    subscription: Subscription,
    history: History,
    index: Index,
    job: Job,
) -> StreamingQuery:
    """Read and decode the log once for both sinks, checkpointing after both writes succeed."""

    def write_to_sinks(quotes: DataFrame, token: str) -> None:
        history.append(quotes.withColumnRenamed("timestamp", "dates"), token)
        make_upsert_handler(index, ARRIVAL_ORDER)(quotes, token)

    pipeline = BatchPipeline(
        write_to_sinks,
        prepare=lambda ticks: to_quotes(ticks, *with_sent_order(ARRIVAL_ORDER, ticks)),
        reject_reason=null_key_reason("currency"),
    )
    return start_consumer(spark, subscription, job, pipeline)


def publish_then_consume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the scheduled pipeline once on the landed responses and return rows from both sinks."""
    base_dir = resolve_output_dir(spark, out_dir, "chain")
    history, index = _create_sinks(spark, base_dir)
    landing = Landing(table_path(data_dir, "market_snapshots"))
    run_pipeline(
        spark,
        landing,
        MessageTable(f"{base_dir}/messages"),
        history,
        index,
        f"{base_dir}/jobs",
    )

    def with_sink_label(df: DataFrame, sink: str, time_col: str) -> DataFrame:
        return df.select(lit(sink).alias("sink"), "*").withColumnRenamed(
            time_col, "quoted_at"
        )

    history_rows = with_sink_label(history.read(), "history", "dates")
    return history_rows.unionByName(
        with_sink_label(index.read(), "latest", "timestamp")
    )


def fan_out_all_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume all topics into both sinks; return the index with history row counts per currency."""
    base_dir = resolve_output_dir(spark, out_dir, "fan-out")
    history, index = _create_sinks(spark, base_dir)
    await_queries(
        start_fan_out(spark, stored_log(data_dir), history, index, Job.at(base_dir))
    )
    history_stats = (
        history.read()
        .groupBy("currency")
        .agg(count("*").alias("n_history_rows"), F.max("dates").alias("newest_dates"))
    )
    return index.read().join(history_stats, "currency", "left")


def _create_sinks(spark: SparkSession, base_dir: str) -> tuple[AppendTable, KeyedTable]:
    return AppendTable(spark, f"{base_dir}/history", HISTORY), KeyedTable(
        spark, f"{base_dir}/index"
    )
