"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, those that minimise relative
entropy to a uniform rate of 1 are ``min(cap, exp(tilt * size))``, with one tilt per source. The
tilts minimise a convex dual whose gradient is a source's expected word count minus its target. They
are fitted with Newton's method, and the rates are then rounded to integer copy counts. Everything
runs in Spark SQL.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickfold.llm.corpus import (
    WORD_PATTERN,
    apply_copy_counts,
    build_lookup,
    null_safe_join_key,
    read_corpus,
    row_key,
)
from tickfold.operators.series import Series, preceding_sum, key_total, running_rank
from tickfold.session import task_count
from tickfold.workspace import materialize

MAX_COPIES = 3

_TOLERANCE = 1e-6
_STEPS_PER_PASS = 6
_MAX_PASSES = 30
_MIN_PROBABILITY = 1e-9


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, text, source) to sample.

    A budget of ``share`` times the total word count is split across sources by ``weights`` (source,
    weight). Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed. Rates are tilted by ``size ** length_power``: at 1, entropy is measured per
    document, so the rates of long documents change most; at 0, it is measured per word, so the rate
    is uniform within a source.

    Returns, per row: doc_id, size, source_size, target, taken, copies, rate, source and row_key.
    A source's sampled word count differs from its target by at most half of one of its documents.
    The result depends on ``seed`` and not on the partitioning.

    Null is treated as its own source, and sources without a positive weight are not sampled. Null
    or empty texts have size 0 and no copies; long texts are never split. Duplicate rows and rows
    with a null id each count as a document. Other columns are ignored, and empty input returns an
    empty plan.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            row_key("text", "source"),
            null_safe_join_key("source").alias("source_key"),
            zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
            .cast("bigint")
            .alias("size"),
        )
    )
    histogram = materialize(
        doc_sizes.groupBy("source_key", "size").agg(F.sum("size").alias("words"))
    )
    rate = _sampling_rate(max_copies, length_power)
    tilts = _fit_tilts(
        histogram,
        _compute_source_targets(histogram, weights, share, max_copies),
        max_copies,
        length_power,
    )
    doc_rates = (
        build_lookup(tilts, "source_key").join(doc_sizes).withColumn("rate", rate)
    )
    return _sample_copy_counts(doc_rates, max_copies, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "rate",
        "source",
        "row_key",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mixture``."""
    plan = plan_mixture(docs, weights, **options)
    return apply_copy_counts(docs, row_key("text", "source"), plan, F.sum("copies"))


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights cycling from 1 to ``period`` to the sources in code point order, nulls last."""
    order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    partitioned = materialize(sources.withColumn("range_no", spark_partition_id()))
    ranked = Series([], [order], col("range_no")).with_running(
        partitioned, place=running_rank()
    )
    return ranked.select("source", ((col("place") - 1) % period + 1).alias("weight"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture the size of the corpus, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus(spark, data_dir, "documents")
    return plan_mixture(docs, cyclic_weights(docs)).drop("row_key")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate words by water-filling: each source gets ``weight * level``, up to its capacity."""
    source_weights = weights.groupBy(
        null_safe_join_key("source").alias("source_key")
    ).agg(F.sum("weight").cast("double").alias("weight"))
    sources = materialize(
        histogram.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("room", col("source_size").cast("double") * max_copies)
        .join(
            source_weights.filter("weight > 0 AND NOT isnan(weight)"),
            "source_key",
            "left",
        )
    )
    target = least(
        "room", zeroifnull(col("weight") * _solve_water_filling_level(sources, share))
    )
    return sources.select("source_key", "source_size", target.alias("target"))


def _solve_water_filling_level(sources: DataFrame, share: float) -> float:
    """Solve for words per unit of weight. Each pass redistributes the excess of capped sources."""
    level = 0.0
    while True:
        is_capped = col("room") <= col("weight") * level
        remaining = share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, col("room")))
        )
        (next_level,) = sources.agg(
            remaining / F.sum(when(~is_capped, col("weight")))
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _sampling_rate(max_copies: int, length_power: float) -> Column:
    """Return the expected number of copies of a document given its source's ``tilt``."""
    cap = lit(float(max_copies))
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(col("target") >= cap * col("source_size"), cap)
        .otherwise(least(cap, exp(col("tilt") * F.pow("size", length_power))))
    )


def _fit_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, length_power: float
) -> DataFrame:
    """Solve the dual problem on word counts pre-aggregated by source and document size."""
    initial = {"tilt": 0.0, "low": -math.inf, "high": math.log(max_copies)}
    state = histogram.join(targets, "source_key").withColumns(
        {k: lit(v) for k, v in initial.items()}
    )
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            state = _newton_step(state, max_copies, length_power)
        state = materialize(state)
        if state.filter("NOT settled").isEmpty():
            return state.select(
                "source_key", "source_size", "target", "tilt"
            ).distinct()
    raise RuntimeError("entropy balancing did not converge")


def _newton_step(state: DataFrame, max_copies: int, length_power: float) -> DataFrame:
    """Run one Newton step per source, falling back to bisection if the cap causes an overshoot."""
    source_window = Window.partitionBy("source_key")
    rate = _sampling_rate(max_copies, length_power)
    tilt = col("tilt")
    gradient = col("gradient")
    slope = when(rate < max_copies, rate * F.pow("size", length_power))
    newton_tilt = tilt - try_divide(gradient, col("curvature"))
    in_bracket = (newton_tilt > col("low")) & (newton_tilt < col("high"))
    midpoint = (col("low") + col("high")) / 2
    return (
        state.withColumns(
            {
                "gradient": F.sum(col("words") * rate).over(source_window)
                - col("target"),
                "curvature": F.sum(col("words") * slope).over(source_window),
            }
        )
        .withColumns(
            {
                "settled": F.abs(gradient) <= _TOLERANCE * greatest("target", lit(1.0)),
                "low": when(gradient < 0, tilt).otherwise(col("low")),
                "high": when(gradient > 0, tilt).otherwise(col("high")),
            }
        )
        .withColumn(
            "tilt",
            when(col("settled"), tilt)
            .when(in_bracket, newton_tilt)
            .otherwise(midpoint),
        )
    )


def _sample_copy_counts(doc_rates: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Round each rate down, then add one extra copy per document until the target is met.

    Extra copies are assigned by Pareto sampling (Rosen, 1997): documents are ranked by the odds of
    a uniform draw divided by the odds of their rate's fractional part. The ranking is partitioned
    by priority range, so no task processes a whole source.
    """
    size, base_copies = col("size"), floor("rate")
    uniform = (pmod(xxhash64(lit(seed), "row_key"), lit(2**50)) + 0.5) / 2**50
    probability = (col("rate") - base_copies) * (
        1 - 2 * _MIN_PROBABILITY
    ) + _MIN_PROBABILITY
    candidates = doc_rates.withColumns(
        {
            "priority": log(uniform / (1 - uniform))
            - log(probability / (1 - probability)),
            "offer": when(base_copies < max_copies, size).otherwise(0),
        }
    )
    priority_bucket = floor(col("priority") * task_count(doc_rates.sparkSession))
    with_totals = Series(
        ["source_key"], ["priority", "row_key"], priority_bucket
    ).with_running(
        candidates, before=preceding_sum("offer"), certain=key_total(base_copies * size)
    )
    remaining_words = col("target") - col("certain") - col("before")
    has_extra_copy = (col("offer") > 0) & (size <= 2 * remaining_words)
    return with_totals.withColumn("copies", base_copies + has_extra_copy.cast("bigint"))
