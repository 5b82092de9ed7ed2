"""Streaming deduplication of quotes, regardless of how often or how late they are republished."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import HOUR
from tickfold.functions.columns import all_not_null
from tickfold.operators.batches import null_key_reason
from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import QUOTE_KEY, QUOTE_VALUES, to_history
from tickfold.schemas import ARRIVAL_ORDER, HISTORY
from tickfold.sinks.periods import PeriodTable
from tickfold.streaming.consumer import Subscription, start_consumer, stored_log
from tickfold.streaming.runner import BatchPipeline, Job, await_queries
from tickfold.workspace import materialize, resolve_output_dir

_ARRIVAL_SCHEMA = (
    "broker_ts timestamp, topic string, partition_id bigint, msg_offset bigint"
)


class DistinctQuotes:
    """Maintains a table of the earliest message for each currency and quote time.

    The table itself is the deduplication state. Spark's streaming ``dropDuplicates`` would need
    a watermark to bound its state, which would drop late quotes. A batch reads only the hourly
    periods that its quotes fall into and appends the new quotes. Topic partitions are consumed at
    different rates, so a message can precede one that was already written. In that case, the
    period is rewritten without the superseded message.
    """

    def __init__(self, spark: SparkSession, job: Job):
        self._spark, self._job = spark, job
        self.table = PeriodTable(
            spark, job.path("quotes"), f"{HISTORY}, {_ARRIVAL_SCHEMA}", "dates", HOUR
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        """Start consuming the log. Messages missing a currency or time go to the job's rejects."""
        pipeline = BatchPipeline(
            self._update,
            prepare=lambda ticks: to_history(ticks, *ARRIVAL_ORDER),
            reject_reason=null_key_reason(*QUOTE_KEY),
        )
        return start_consumer(self._spark, subscription, self._job, pipeline)

    def read(self) -> DataFrame:
        """Read the deduplicated quotes, each with the ``broker_ts`` of its earliest message."""
        return self.table.read().select(*QUOTE_KEY, *QUOTE_VALUES, "broker_ts")

    def _update(self, batch: DataFrame, token: str) -> None:
        quotes = batch.filter(all_not_null(*QUOTE_KEY))
        key = list(QUOTE_KEY)
        affected_periods = self.table.periods_touched_by(quotes)
        if not affected_periods:
            self.table.append(deduplicate_quotes(quotes), token)
            return
        deduplicated = materialize(deduplicate_quotes(quotes))
        arrival_order = struct(*ARRIVAL_ORDER)
        existing = Lookup(deduplicated.select(key), key).join(
            self.table.read(affected_periods), "left_semi"
        )
        joined = deduplicated.join(
            existing.select(*key, arrival_order.alias("rival")), key, "left"
        )
        upserts = materialize(
            joined.filter(isnull("rival") | (arrival_order < col("rival")))
        )

        updates = upserts.filter("rival IS NOT NULL")
        overwrite_periods = (
            self.table.periods_touched_by(updates) | self.table.scattered_periods()
        )
        retained = self.table.read(overwrite_periods).join(
            updates.select(key), key, "left_anti"
        )
        self.table.append(
            retained.unionByName(upserts.drop("rival")), token, overwrite_periods
        )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the earliest-arriving quote for each currency and quote time."""
    earliest = F.min(struct(*ARRIVAL_ORDER, *QUOTE_VALUES)).alias("first")
    return quotes.groupBy(*QUOTE_KEY).agg(earliest).select(*QUOTE_KEY, "first.*")


def stream_distinct_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate repeated polls in the message stream and return each quote's first arrival."""
    quotes = DistinctQuotes(
        spark, Job.at(resolve_output_dir(spark, out_dir, "distinct-quotes"))
    )
    await_queries(quotes.start(stored_log(data_dir)))
    return quotes.read()
