"""Volatility model that forecasts an asset's absolute log return over the next hour."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, size, sort_array

from tickfold.functions.clock import DAY, HOUR, period_start
from tickfold.functions.numbers import binned_median, sorted_median
from tickfold.models.holdout import (
    HOLDOUT_PERIOD,
    latest_quote_time,
    label_known_by,
    starts_from,
)
from tickfold.operators.quotes import adjacent_bar_value, bar_returns
from tickfold.sinks.records import RecordLog
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize, resolve_output_dir

# Candidate scale factors for the grid search.
SCALES = (0.4, 0.5, 0.6, 0.7, 0.85, 1.0)

# Shrinkage weight of the market-wide median move, as a number of per-asset observations.
MARKET_WEIGHT = 1


def volatility_features(history: DataFrame) -> DataFrame:
    """Compute each hourly absolute return, its one-day rolling median and the next hour's value."""
    day_window = (
        Window.partitionBy("currency").orderBy("bar").rangeBetween(1 - DAY // HOUR, 0)
    )
    abs_returns = (
        bar_returns(history, HOUR)
        .select("currency", "bar", F.abs("log_return").alias("last_move"))
        .withColumns(
            {
                "recent": sort_array(collect_list("last_move").over(day_window)),
                "next_move": adjacent_bar_value("last_move", 1),
            }
        )
    )
    rolling_stats = {"n_recent": size("recent"), "recent_move": sorted_median("recent")}
    return materialize(abs_returns.withColumns(rolling_stats).drop("recent"))


@dataclass(frozen=True)
class VolatilityModel:
    """Forecasts ``scale`` times an asset's rolling median move, shrunk towards the market median.

    Shrinkage is stronger for assets with few recent observations.
    """

    cutoff: int
    n_train: int
    median_move: float
    scale: float = 1.0

    @classmethod
    def fit(cls, features: DataFrame, cutoff: int) -> "VolatilityModel":
        """Select the scale that minimises median absolute error on quotes before ``cutoff``."""
        train_df = features.filter(
            label_known_by(cutoff, HOUR) & col("next_move").isNotNull()
        )
        n_train, median = train_df.agg(count("*"), binned_median("next_move")).first()
        unscaled = cls(cutoff, n_train, median or 0.0)
        if not n_train:
            return unscaled
        candidates = [replace(unscaled, scale=scale) for scale in SCALES]
        errors = list(
            train_df.agg(
                *(median_error(model.forecast()) for model in candidates)
            ).first()
        )
        return candidates[errors.index(min(errors))]

    def forecast(self) -> Column:
        """Return the predicted ``next_move`` for rows of ``volatility_features``."""
        asset_term = col("n_recent") * col("recent_move")
        shrunk_median = (asset_term + MARKET_WEIGHT * self.median_move) / (
            col("n_recent") + MARKET_WEIGHT
        )
        return self.scale * shrunk_median


def median_error(forecast: Column) -> Column:
    """Return an aggregate expression for the median absolute error of a ``next_move`` forecast."""
    return binned_median(F.abs(col("next_move") - forecast))


def bot_volatility_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all but the last two days, save the model and metrics, and score the holdout."""
    output_dir = resolve_output_dir(spark, out_dir, "volatility")
    history = read_table(spark, data_dir, "price_history")
    cutoff = latest_quote_time(history) - HOLDOUT_PERIOD
    features = volatility_features(history)
    model = VolatilityModel.fit(features, cutoff)
    RecordLog(spark, f"{output_dir}/model").add(asdict(model))

    scored = features.filter(starts_from(cutoff, HOUR)).select(
        "currency",
        period_start("bar", HOUR).alias("hour_start"),
        "last_move",
        "next_move",
        model.forecast().alias("forecast"),
    )
    metrics = scored.agg(
        count("next_move").alias("n_test"),
        median_error(col("forecast")).alias("model_error"),
        median_error(col("last_move")).alias("last_move_error"),
        median_error(lit(model.median_move)).alias("median_move_error"),
    )
    RecordLog(spark, f"{output_dir}/quality").add(
        {"cutoff": cutoff, **metrics.first().asDict()}
    )
    return scored
