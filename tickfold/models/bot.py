"""Half-hourly trading bot: one decision per indexed asset, from direction and volatility models.

The bot only writes decisions to a table; order execution is left to downstream consumers.
"""

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lit,
    max_by,
    median,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickfold.functions.clock import DAY, HALF_HOUR, HOUR, SECOND, period_no
from tickfold.functions.numbers import is_positive
from tickfold.models.direction import DirectionModel, direction_features
from tickfold.models.volatility import VolatilityModel, volatility_features
from tickfold.operators.quotes import last_price, priced_rows
from tickfold.sinks.records import RecordLog
from tickfold.sinks.tables import AppendTable
from tickfold.sources.tables import read_table, read_indexed_documents
from tickfold.workspace import materialize, resolve_output_dir

DECISION = (
    "decided_at timestamp, currency string, price double, p_up double, expected_move double, "
    "action string, stake double"
)

REFIT_AFTER = DAY

# A bar's features need the preceding day of returns, which in turn need one earlier close.
FEATURE_LOOKBACK = DAY + 2 * HOUR

# Documents and signals older than this are stale and do not trigger trades.
MAX_AGE = 2 * HOUR

# Minimum absolute difference between the up and down probabilities required to trade.
MIN_EDGE = 0.1

# Volatility target: the expected hourly move at which an edge of 1 gets the full stake of 1.
TARGET_MOVE = 0.005

Model = TypeVar("Model", DirectionModel, VolatilityModel)


def run_bot(
    history: DataFrame,
    documents: DataFrame,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write and return the decisions for the last half-hour bar completed by ``as_of``.

    Without ``as_of``, the bar is ``last_active_bar(history)``. Later quotes are ignored. Each bar
    is processed once, so reruns are idempotent. The models under ``output_dir`` are refitted daily;
    other runs compute features from just over one day of history.
    """
    if as_of is None:
        now = (last_active_bar(history) + 1) * HALF_HOUR
    else:
        now = int(as_of.timestamp()) * SECOND // HALF_HOUR * HALF_HOUR
    decisions = AppendTable(history.sparkSession, f"{output_dir}/decisions", DECISION)
    token = f"as_of_{now}"
    if not decisions.holds(token):
        past_quotes = history.filter(col("dates") < _timestamp_literal(now))
        prices = _prices_as_of(now, documents, past_quotes)
        signals = prices.join(
            _signals(past_quotes, now, output_dir), "currency", "left"
        )
        decisions.append(decide(signals, now), token)
    return decisions.read(token)


def last_active_bar(history: DataFrame) -> int:
    """Return the latest half-hour bar in which the feed was active, or 0 without valid quotes.

    An active bar directly follows a bar with quotes and has at least half the median asset count
    per bar. This prevents an isolated future-dated row from advancing the decision time.
    """
    bars = priced_rows(history).groupBy(period_no("dates", HALF_HOUR).alias("bar"))
    bars = materialize(bars.agg(count_distinct("currency").alias("n_assets")))
    candidates = bars.filter(
        2 * col("n_assets") >= bars.agg(median("n_assets")).scalar()
    )
    with_previous = candidates.join(
        bars.selectExpr("bar + 1 AS bar", "bar AS before"), "bar", "left"
    )
    return with_previous.selectExpr("coalesce(max(before) + 1, max(bar), 0)").first()[0]


def decide(signals: DataFrame, now: int) -> DataFrame:
    """Add an ``action`` (buy, sell, hold, or skip if data is missing or stale) and its ``stake``.

    The stake is a position size from 0 to 1 that grows with the edge and shrinks with the expected
    move.
    """
    has_fresh_data = (
        is_positive("price")
        & unix_micros("timestamp").between(now - MAX_AGE, now)
        & col("p_up").isNotNull()
        & col("expected_move").isNotNull()
    )
    p_down = greatest(1 - col("p_up") - col("flat_share"), lit(0.0))
    edge = when(has_fresh_data, (col("p_up") - p_down) * (1 - col("flat_share")))
    action = when(edge.isNull(), "skip").when(edge >= MIN_EDGE, "buy")
    action = action.when(edge <= -MIN_EDGE, "sell").otherwise("hold")
    position_size = (
        F.abs(edge) * TARGET_MOVE / greatest("expected_move", lit(TARGET_MOVE))
    )
    return signals.withColumns(
        {
            "decided_at": _timestamp_literal(now),
            "action": action,
            "stake": when(F.abs(edge) >= MIN_EDGE, position_size).otherwise(0.0),
        }
    )


def _prices_as_of(now: int, documents: DataFrame, past_quotes: DataFrame) -> DataFrame:
    """Return each document's price and timestamp as of ``now``.

    Documents dated after ``now`` fall back to the latest past quote within ``MAX_AGE``.
    """
    recent = priced_rows(past_quotes).filter(
        col("dates") >= _timestamp_literal(now - MAX_AGE)
    )
    latest = struct(F.max("dates").alias("timestamp"), last_price().alias("price"))
    quote = when(col("timestamp") > _timestamp_literal(now), col("last"))
    return (
        documents.join(
            recent.groupBy("currency").agg(latest.alias("last")), "currency", "left"
        )
        .select(
            "currency", quote.otherwise(struct("timestamp", "price")).alias("quote")
        )
        .select("currency", "quote.*")
    )


def _signals(history: DataFrame, now: int, output_dir: str) -> DataFrame:
    """Return the latest ``p_up``, ``flat_share`` and ``expected_move`` for each currency."""
    direction_model, half_hour_bars = _load_or_refit(
        DirectionModel, direction_features, history, now, f"{output_dir}/direction"
    )
    direction_signals = _latest_signals(
        half_hour_bars,
        HALF_HOUR,
        now,
        direction_model.p_up().alias("p_up"),
        "flat_share",
    )
    volatility_model, hourly_bars = _load_or_refit(
        VolatilityModel, volatility_features, history, now, f"{output_dir}/moves"
    )
    volatility_signals = _latest_signals(
        hourly_bars, HOUR, now, volatility_model.forecast().alias("expected_move")
    )
    return direction_signals.join(volatility_signals, "currency", "full")


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def _load_or_refit(
    model_cls: type[Model],
    build_features: Callable[[DataFrame], DataFrame],
    history: DataFrame,
    now: int,
    path: str,
) -> tuple[Model, DataFrame]:
    """Return the model at ``path`` and the features to score, refitting if missing or stale."""
    model_log = RecordLog(history.sparkSession, path)
    record = model_log.last()
    if record and 0 <= now - record["cutoff"] < REFIT_AFTER:
        recent = history.filter(
            col("dates") >= _timestamp_literal(now - MAX_AGE - FEATURE_LOOKBACK)
        )
        return model_cls(**record), build_features(recent)
    features = build_features(history)
    model = model_cls.fit(features, now)
    model_log.add(asdict(model))
    return model, features


def _latest_signals(
    features: DataFrame, width: int, now: int, *signals: Column | str
) -> DataFrame:
    """Return ``signals`` for each currency's latest bar, if it ended at most ``MAX_AGE`` ago."""
    fresh = features.filter((col("bar") + 1) * width >= now - MAX_AGE)
    latest = fresh.groupBy("currency").agg(
        max_by(struct(*signals), "bar").alias("signals")
    )
    return latest.select("currency", "signals.*")


def run_half_hour_bot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the bot once over the collected quotes; return its decision for every indexed asset."""
    history = read_table(spark, data_dir, "price_history")
    return run_bot(
        history,
        read_indexed_documents(spark, data_dir),
        resolve_output_dir(spark, out_dir, "bot"),
    )
