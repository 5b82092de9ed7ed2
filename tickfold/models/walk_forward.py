"""Walk-forward validation of per-asset half-hour return models: refit daily, test the next day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    count,
    covar_pop,
    expr,
    try_divide,
    var_pop,
)

from tickfold.functions.clock import DAY, HALF_HOUR, epoch_day_to_date
from tickfold.functions.numbers import floor_div
from tickfold.operators.quotes import adjacent_bar_value, bar_returns
from tickfold.sources.tables import read_table

TRAINING_DAYS = 3
MIN_TRAINING_PAIRS = 24


def walk_forward(history: DataFrame) -> DataFrame:
    """Fit an AR(1) model of returns per currency and day, and report its error on that day.

    Each model is fitted by least squares on the preceding ``TRAINING_DAYS``. ``naive_mae`` is the
    error of a zero-return baseline. All fits reuse the shuffle that orders each currency's bars.
    """
    pairs = (
        bar_returns(history, HALF_HOUR)
        .select(
            "currency",
            floor_div("bar", DAY // HALF_HOUR).alias("day"),
            adjacent_bar_value("log_return", -1).alias("x"),
            col("log_return").alias("y"),
        )
        .filter("x IS NOT NULL")
    )
    train_window = (
        Window.partitionBy("currency").orderBy("day").rangeBetween(-TRAINING_DAYS, -1)
    )
    slope = try_divide(
        covar_pop("x", "y").over(train_window), var_pop("x").over(train_window)
    )
    fitted = pairs.withColumns(
        {
            "n_train": count("*").over(train_window),
            "x_varies": F.min("x").over(train_window) < F.max("x").over(train_window),
            "intercept": avg("y").over(train_window)
            - slope * avg("x").over(train_window),
            "slope": slope,
        }
    )
    return (
        fitted.filter((col("n_train") >= MIN_TRAINING_PAIRS) & col("x_varies"))
        .groupBy("currency", epoch_day_to_date("day").alias("test_day"))
        .agg(
            *(
                any_value(name).alias(name)
                for name in ("n_train", "intercept", "slope")
            ),
            count("*").alias("n_test"),
            expr("avg(abs(y - intercept - slope * x))").alias("model_mae"),
            expr("avg(abs(y))").alias("naive_mae"),
        )
    )


def bot_walk_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each asset's return model daily and compare it with a zero-return baseline."""
    return walk_forward(read_table(spark, data_dir, "price_history"))
