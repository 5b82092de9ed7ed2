"""Live OHLC candles that are updated whenever a late tick arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import HALF_HOUR, HOUR, floor_time
from tickfold.operators.batches import distinct_ticks
from tickfold.operators.quotes import priced_ticks
from tickfold.sinks.periods import PeriodTable
from tickfold.sinks.tables import AppendTable
from tickfold.sources.tables import stream_table
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import resolve_output_dir

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
_POSITION_TYPE = "struct<last_updated timestamp, tick_seq bigint>"
_CANDLE_SCHEMA = (
    "currency string, bar_start timestamp, open_price double, high_price double, "
    f"low_price double, close_price double, n_ticks bigint, opened {_POSITION_TYPE}, closed {_POSITION_TYPE}"
)


def merge_candles(candles: DataFrame) -> DataFrame:
    """Merge partial candles for the same currency and bar."""
    return candles.groupBy("currency", "bar_start").agg(
        min_by("open_price", "opened").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed").alias("close_price"),
        F.sum("n_ticks").alias("n_ticks"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


class LiveCandles:
    """Maintains a candle table from a tick stream.

    Bars are never finalized, so there is no watermark and late ticks are always accepted. State is
    stored in the table, and a batch rewrites only the hourly partitions it affects. A table of
    processed ``tick_seq`` values prevents redelivered ticks from being counted twice.
    """

    def __init__(self, spark: SparkSession, job: Job, width: int = HALF_HOUR):
        self._job, self._width = job, width
        self._candles = PeriodTable(
            spark, job.path("candles"), _CANDLE_SCHEMA, "bar_start", HOUR
        )
        self._counted = AppendTable(spark, job.path("counted_ticks"), "tick_seq bigint")

    def start(self, ticks: DataFrame) -> StreamingQuery:
        """Start the streaming query over decoded ticks."""
        return start_job(
            priced_ticks(ticks), self._job, BatchPipeline(self._update, distinct_ticks)
        )

    def read(self) -> DataFrame:
        """Read the current candles."""
        return self._candles.read().drop("opened", "closed")

    def _update(self, batch: DataFrame, token: str) -> None:
        new_ticks = self._counted.without_stored(batch, "tick_seq")
        sort_key = struct("last_updated", "tick_seq")
        partial_candles = new_ticks.select(
            "currency",
            floor_time("last_updated", self._width).alias("bar_start"),
            *(col("price").alias(name) for name in _PRICE_COLUMNS),
            lit(1).alias("n_ticks"),
            sort_key.alias("opened"),
            sort_key.alias("closed"),
        )
        affected_periods = self._candles.periods_touched_by(partial_candles)
        merged = merge_candles(
            self._candles.read(affected_periods).unionByName(partial_candles)
        )
        self._candles.replace(merged, token, affected_periods)
        self._counted.append(new_ticks, token)


def stream_half_hour_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the tick stream into 30-minute candles per asset and return them."""
    candles = LiveCandles(
        spark, Job.at(resolve_output_dir(spark, out_dir, "live-candles"))
    )
    await_queries(candles.start(stream_table(spark, data_dir, "tick_batches")))
    return candles.read()
