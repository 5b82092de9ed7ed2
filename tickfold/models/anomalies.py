"""Anomaly detection on streaming ticks, using each asset's typical historical price change."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    lit,
    row_number,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.numbers import is_positive, log_ratio, sorted_median
from tickfold.operators.batches import distinct_ticks
from tickfold.operators.joins import Lookup
from tickfold.operators.medians import exact_medians
from tickfold.operators.quotes import price_steps
from tickfold.operators.series import Series
from tickfold.sinks.tables import RevisableTable, VersionedTable
from tickfold.sources.tables import read_table, stream_table
from tickfold.streaming.ordered import OrderedBatchHandler
from tickfold.streaming.runner import BatchPipeline, Job, start_job, await_queries
from tickfold.workspace import cached, resolve_output_dir

MODEL = "currency string, normal_step double"

MIN_STEPS = 30
MIN_NORMAL_STEP = 0.001

# Each tick is scored against the median of this many preceding prices, in units of normal_step.
RECENT_PRICES = 5
ANOMALY_THRESHOLD = 20


def fit_normal_steps(history: DataFrame, model: VersionedTable, token: str) -> None:
    """Save the median absolute log price change per currency with at least ``MIN_STEPS`` steps."""
    steps = price_steps(history).select("currency", F.abs("step").alias("size"))
    with cached(steps):
        medians = exact_medians(steps, "currency", "size").filter(
            col("n_values") >= MIN_STEPS
        )
        normal_step = greatest("median", lit(MIN_NORMAL_STEP))
        model.replace(medians.withColumn("normal_step", normal_step), token)


def abnormal_ticks(ticks: DataFrame, model: Lookup) -> DataFrame:
    """Return ticks more than ``ANOMALY_THRESHOLD`` normal steps from the trailing median price."""
    lags = {f"price_{n}": ("price", -n) for n in range(1, RECENT_PRICES + 1)}
    with_lags = (
        Series.by_quantiles(ticks, ["currency"], ["tick_seq"])
        .with_shifted(ticks, **lags)
        .filter(col(f"price_{RECENT_PRICES}").isNotNull())
        .withColumn("usual", sort_array(array(*lags)))
    )
    score = log_ratio("price", sorted_median("usual")) / col("normal_step")
    return (
        model.join(with_lags)
        .withColumn("score", score)
        .filter(F.abs("score") > ANOMALY_THRESHOLD)
    )


def recent_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest ``RECENT_PRICES`` ticks per currency. Tasks apply the limit locally too."""
    row_num = row_number().over(
        Window.partitionBy("currency").orderBy(desc("tick_seq"))
    )
    return (
        ticks.withColumn("age", row_num).filter(col("age") <= RECENT_PRICES).drop("age")
    )


class AnomalyScorer:
    """Maintains a table of anomalous ticks. A late-arriving tick can revise subsequent scores."""

    def __init__(self, spark: SparkSession, job: Job, model: DataFrame):
        self._job = job
        anomaly_schema = f"tick_seq bigint, {MODEL}, score double"
        self._anomalies = RevisableTable(
            spark, job.path("anomalies"), anomaly_schema, "tick_seq"
        )
        tick_schema = "tick_seq bigint, currency string, price double"
        detect = partial(abnormal_ticks, model=Lookup(model, ["currency"]))
        self._update = OrderedBatchHandler(
            spark, job, tick_schema, self._anomalies, detect, recent_ticks
        )

    def start(self, ticks: DataFrame) -> StreamingQuery:
        """Start the streaming query that scores decoded ticks."""
        valid_ticks = ticks.filter(col("id").isNotNull() & is_positive("current_price"))
        prices = valid_ticks.selectExpr(
            "tick_seq", "id AS currency", "current_price AS price"
        )
        return start_job(prices, self._job, BatchPipeline(self._update, distinct_ticks))

    def read(self) -> DataFrame:
        """Return the anomalies detected so far."""
        return self._anomalies.read()


def score_tick_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the tick stream and return its anomalies, fitting a model first if none is saved."""
    job = Job.at(resolve_output_dir(spark, out_dir, "anomalies"))
    model = VersionedTable(spark, job.path("model"), MODEL)
    if not model.tokens():
        fit_normal_steps(
            read_table(spark, data_dir, "price_history"), model, "first-fit"
        )
    scorer = AnomalyScorer(spark, job, model.read())
    await_queries(scorer.start(stream_table(spark, data_dir, "tick_batches")))
    return scorer.read()
