"""Total market cap of the latest-quote index after each batch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lead, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.numbers import is_positive
from tickfold.operators.intervals import interval_totals_at_points
from tickfold.sinks.tables import AppendTable, VersionedTable
from tickfold.sources.tables import stream_table
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import resolve_output_dir

_MARKET_CAP_SCHEMA = "id string, batch_id bigint, tick_seq bigint, market_cap double"
_TOTAL_SCHEMA = "batch_id bigint, n_assets bigint, n_refreshed bigint, total_cap double"


def get_latest_caps_per_batch(caps: DataFrame) -> DataFrame:
    """Return the latest tick per asset and batch. Expects non-null ids and valid market caps."""
    return caps.groupBy("id", "batch_id").agg(*_latest_cap_aggregates())


def _latest_cap_aggregates() -> list[Column]:
    return [max_by(name, "tick_seq").alias(name) for name in ("tick_seq", "market_cap")]


def compute_market_totals(
    refreshes: DataFrame, batch_ids: DataFrame, first_id: int, last_id: int
) -> DataFrame:
    """Compute the market totals as of each batch in ``batch_ids``.

    The ids must be distinct and between ``first_id`` and ``last_id``, inclusive. An asset's cap
    comes from its highest ``tick_seq`` so far and is carried forward until its next refresh.
    """
    # At this point each asset has at most one row per batch, regardless of its tick count.
    asset_window = Window.partitionBy("id").orderBy("batch_id")
    cap_intervals = refreshes.select(
        greatest("batch_id", lit(first_id)).alias("first"),
        coalesce(lead("batch_id").over(asset_window) - 1, lit(last_id)).alias("last"),
        max_by("market_cap", "tick_seq").over(asset_window).alias("value"),
    ).filter("first <= last")

    totals = interval_totals_at_points(
        cap_intervals, batch_ids.toDF("point"), last_id - first_id + 1
    )
    refresh_counts = refreshes.groupBy(col("batch_id").alias("point")).count()
    return totals.join(refresh_counts, "point", "left").selectExpr(
        "point AS batch_id",
        "n_intervals AS n_assets",
        "zeroifnull(count) AS n_refreshed",
        "total AS total_cap",
    )


class MarketTotal:
    """Maintains a table of market cap totals from a tick stream.

    When batches arrive in order, the only state read is each asset's current cap. Ticks from an
    older batch cause the totals from that batch onward to be recomputed from the full refresh log.
    """

    def __init__(self, spark: SparkSession, job: Job):
        self._job = job
        self._totals = VersionedTable(spark, job.path("totals"), _TOTAL_SCHEMA)
        self._caps = VersionedTable(spark, job.path("caps"), _MARKET_CAP_SCHEMA)
        self._refreshes = AppendTable(spark, job.path("refreshes"), _MARKET_CAP_SCHEMA)

    def start(self, ticks: DataFrame) -> StreamingQuery:
        """Start the streaming query over decoded ticks."""
        return start_job(
            ticks.select(self._caps.schema.names),
            self._job,
            BatchPipeline(self._update),
        )

    def read(self) -> DataFrame:
        """Read the current totals, one row per batch."""
        return self._totals.read()

    def _update(self, batch: DataFrame, token: str) -> None:
        valid_ticks = batch.filter(col("id").isNotNull() & is_positive("market_cap"))
        self._refreshes.append(get_latest_caps_per_batch(valid_ticks), token)
        current_caps = self._caps.read().unionByName(self._refreshes.read(token))

        totals = self._totals.read()
        max_processed_id = totals.agg(F.max("batch_id")).scalar()
        batch_range = batch.agg(
            F.min("batch_id").alias("first"), F.max("batch_id").alias("last")
        )
        first_id, last_id, is_out_of_order = batch_range.select(
            "first", greatest("last", max_processed_id), col("first") < max_processed_id
        ).first()

        refreshes = get_latest_caps_per_batch(
            self._refreshes.read() if is_out_of_order else current_caps
        )
        is_affected = col("batch_id") >= first_id
        batch_ids = batch.select("batch_id").union(
            totals.select("batch_id").filter(is_affected)
        )
        updated_totals = compute_market_totals(
            refreshes, batch_ids.distinct(), first_id, last_id
        )
        self._totals.replace(
            totals.filter(~is_affected).unionByName(updated_totals), token
        )

        # Caps are committed last, so a replayed batch starts from the same caps.
        caps = current_caps.groupBy("id").agg(
            F.max("batch_id").alias("batch_id"), *_latest_cap_aggregates()
        )
        self._caps.replace(caps, token)


def stream_market_total(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and return the total market cap after each batch of the tick stream."""
    market = MarketTotal(
        spark, Job.at(resolve_output_dir(spark, out_dir, "market-total"))
    )
    await_queries(market.start(stream_table(spark, data_dir, "tick_batches")))
    return market.read()
