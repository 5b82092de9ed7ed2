"""Model of the probability that an asset's price rises in the next half-hour."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lit,
    tanh,
    zeroifnull,
)

from tickfold.functions.clock import DAY, HALF_HOUR, period_start
from tickfold.models.holdout import (
    HOLDOUT_PERIOD,
    latest_quote_time,
    label_known_by,
    starts_from,
)
from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import adjacent_bar_value, bar_returns
from tickfold.sinks.records import RecordLog
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize, resolve_output_dir

FEATURES = ("momentum", "earlier_momentum", "market_momentum", "flat_share")

# Returns well beyond this magnitude saturate, so that bad ticks cannot dominate the fit.
RETURN_SCALE = 0.01

REGULARISATION = 1e-3
SCORE_BINS = 2_000


def direction_features(history: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` and the ``went_up`` label for every half-hour bar with a return.

    Features have no look-ahead and use a one-day lookback window.
    """
    day_window = (
        Window.partitionBy("currency")
        .orderBy("bar")
        .rangeBetween(1 - DAY // HALF_HOUR, 0)
    )
    bars = materialize(
        bar_returns(history, HALF_HOUR)
        .withColumn("momentum", tanh(col("log_return") / RETURN_SCALE))
        .withColumns(
            {
                "earlier_momentum": zeroifnull(adjacent_bar_value("momentum", -1)),
                "flat_share": avg(expr("int(log_return = 0)")).over(day_window),
                "went_up": adjacent_bar_value("log_return", 1) > 0,
            }
        )
    )
    market = bars.groupBy("bar").agg(avg("momentum").alias("market_momentum"))
    return Lookup(materialize(market), ["bar"]).join(bars)


@dataclass(frozen=True)
class DirectionModel:
    """A logistic regression over all assets, trained on quotes before ``cutoff``."""

    cutoff: int
    n_train: int
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame, cutoff: int) -> "DirectionModel":
        """Fit the model, falling back to an intercept-only model if either class is missing."""
        train_df = features.where(
            label_known_by(cutoff, HALF_HOUR) & col("went_up").isNotNull()
        )
        n_train, n_up = train_df.agg(count("*"), count_if("went_up")).first()
        if n_up in (0, n_train):
            return cls(cutoff, n_train, math.log((n_up + 1) / (n_train - n_up + 1)), {})
        examples = train_df.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("went_up").cast("double").alias("label"),
        )
        fitted = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(examples)
        weights = dict(zip(FEATURES, fitted.coefficients.toArray().tolist()))
        return cls(cutoff, n_train, fitted.intercept, weights)

    def p_up(self) -> Column:
        """Return the predicted probability of a price rise for rows of ``direction_features``."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def areas_under_curve(
    df: DataFrame, label: str, **scores: Column
) -> dict[str, float | None]:
    """Return the ROC AUC of each score column, or ``None`` where either class is missing.

    Scores must be between 0 and 1. The AUC is approximated from a histogram of ``SCORE_BINS`` bins,
    treating scores in the same bin as ties.
    """
    binned = {name: floor(score * SCORE_BINS) for name, score in scores.items()}
    histogram = (
        df.where(col(label).isNotNull())
        .withColumns(binned)
        .unpivot(label, list(scores), "score", "bin")
        .groupBy("score", "bin")
        .agg(count_if(label).alias("hits"), count_if(~col(label)).alias("misses"))
        .toArrow()
        .to_pandas()
        .sort_values("bin")
    )
    aucs = dict.fromkeys(scores)
    for name, bins in histogram.groupby("score"):
        if bins.hits.any() and bins.misses.any():
            true_negative_rate = (
                bins.misses.cumsum() - bins.misses / 2
            ) / bins.misses.sum()
            aucs[name] = float(true_negative_rate @ bins.hits / bins.hits.sum())
    return aucs


def bot_direction_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all but the last two days, save the model and metrics, and score the holdout."""
    output_dir = resolve_output_dir(spark, out_dir, "direction")
    history = read_table(spark, data_dir, "price_history")
    cutoff = latest_quote_time(history) - HOLDOUT_PERIOD
    features = direction_features(history)
    model = DirectionModel.fit(features, cutoff)
    RecordLog(spark, f"{output_dir}/model").add(asdict(model))

    scored = features.where(starts_from(cutoff, HALF_HOUR)).withColumn(
        "p_up", model.p_up()
    )
    metrics = areas_under_curve(
        scored,
        "went_up",
        model_auc=col("p_up"),
        last_return_auc=(1 + col("momentum")) / 2,
    )
    RecordLog(spark, f"{output_dir}/quality").add({"cutoff": cutoff, **metrics})
    return scored.select(
        "currency",
        period_start("bar", HALF_HOUR).alias("bar_start"),
        col("log_return").alias("last_return"),
        "went_up",
        "p_up",
    )
