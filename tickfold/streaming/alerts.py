"""Alerts on sudden price moves in a tick stream."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.numbers import log_ratio
from tickfold.operators.batches import distinct_ticks
from tickfold.operators.quotes import priced_ticks
from tickfold.operators.series import Series, preceding_max
from tickfold.sinks.tables import RevisableTable
from tickfold.sources.tables import stream_table
from tickfold.streaming.ordered import OrderedBatchHandler
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import resolve_output_dir

# Absolute log return that a fresh quote must exceed to trigger an alert.
ALERT_THRESHOLD = 0.02

_QUOTE_SCHEMA = "tick_seq bigint, currency string, last_updated timestamp"


def _recency_sort_key() -> Column:
    """Build a sort key that ranks the latest quote highest, breaking ties by earliest arrival."""
    return struct("last_updated", bitwise_not("tick_seq").alias("earliness"), "price")


def price_alerts(ticks: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return fresh ticks whose absolute log return from the previous one exceeds ``threshold``.

    A tick is fresh if it is newer than all earlier arrivals for its currency, so late, duplicate
    and corrected quotes neither trigger alerts nor serve as the baseline.
    """
    return (
        Series.by_quantiles(ticks, ["currency"], ["tick_seq"])
        .with_running(ticks, previous=preceding_max(_recency_sort_key()))
        .filter("last_updated > previous.last_updated")
        .withColumn("previous_price", col("previous.price"))
        .withColumn("log_change", log_ratio("price", "previous_price"))
        .filter(F.abs("log_change") > threshold)
        .drop("previous")
    )


def last_fresh_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest fresh tick for each currency."""
    latest_tick = max_by(
        struct("tick_seq", "last_updated", "price"), _recency_sort_key()
    )
    return (
        ticks.groupBy("currency")
        .agg(latest_tick.alias("newest"))
        .select("currency", "newest.*")
    )


class PriceAlerts:
    """Maintains an alert table from a tick stream. Late ticks can add or retract alerts."""

    def __init__(
        self, spark: SparkSession, job: Job, threshold: float = ALERT_THRESHOLD
    ):
        self._job = job
        alert_schema = (
            f"{_QUOTE_SCHEMA}, previous_price double, price double, log_change double"
        )
        self.alerts = RevisableTable(
            spark, job.path("alerts"), alert_schema, "tick_seq"
        )
        compute_alerts = partial(price_alerts, threshold=threshold)
        self._update = OrderedBatchHandler(
            spark,
            job,
            f"{_QUOTE_SCHEMA}, price double",
            self.alerts,
            compute_alerts,
            last_fresh_ticks,
        )

    def start(self, ticks: DataFrame) -> StreamingQuery:
        """Start the streaming query over decoded ticks."""
        return start_job(
            priced_ticks(ticks), self._job, BatchPipeline(self._update, distinct_ticks)
        )

    def read(self) -> DataFrame:
        """Read the current alerts."""
        return self.alerts.read()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on every fresh quote that moves a price by over two percent; return the alerts."""
    alerts = PriceAlerts(
        spark, Job.at(resolve_output_dir(spark, out_dir, "price-alerts"))
    )
    await_queries(alerts.start(stream_table(spark, data_dir, "tick_batches")))
    return alerts.read()
