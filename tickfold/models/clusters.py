"""K-means clustering of assets by market cap, trading volume and price dispersion.

Centroids are initialised from equal-sized market cap buckets rather than randomly as in MLlib.
Results are therefore deterministic across runs and Spark clusters, and never worse than the
initial bucketing.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    call_function,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
    stddev_pop,
    struct,
)

from tickfold.functions.columns import constant_array
from tickfold.functions.numbers import is_positive
from tickfold.operators.quotes import QUOTE_KEY, QUOTE_VALUES, priced_rows
from tickfold.operators.series import Series, running_rank
from tickfold.sinks.records import RecordLog
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize, resolve_output_dir

FEATURES = ("log_cap", "log_volume", "price_swing")
N_CLUSTERS = 5
MIN_ROWS = 10

# The fit has converged once less than this fraction of the assets would be reassigned.
CONVERGENCE_FRACTION = 0.02

# Lloyd's algorithm always converges. This generous limit only turns an infinite loop into an error.
MAX_PASSES = 10_000

# A feature whose standard deviation is below this is treated as constant.
MIN_SPREAD = 1e-12


def asset_features(history: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each currency with at least ``MIN_ROWS`` distinct, valid rows."""
    valid_quotes = priced_rows(history).filter(
        is_positive("volume") & is_positive("market_cap")
    )
    return (
        valid_quotes.select(*QUOTE_KEY, *QUOTE_VALUES)
        .distinct()
        .groupBy("currency")
        .agg(
            avg(log("market_cap")).alias("log_cap"),
            avg(log("volume")).alias("log_volume"),
            stddev_pop(log("price")).alias("price_swing"),
            count("*").alias("n_rows"),
        )
        .filter(col("n_rows") >= MIN_ROWS)
        .drop("n_rows")
    )


def fit_centroids(points: DataFrame, n_points: int, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids.

    ``points`` must contain ``currency``, ``log_cap`` and a standardised feature array ``point``.
    """
    by_cap = Series.by_size(points, [], exp("log_cap"), "currency")
    initial_clusters = by_cap.with_running(points, rank=running_rank()).withColumn(
        "cluster_no", expr(f"({n_points} - rank) * {k} DIV {n_points}")
    )
    means, _ = _cluster_means(initial_clusters, moved=lit(True))
    candidate = None
    for _ in range(MAX_PASSES):
        # A single pass both checks the candidate for convergence and computes the next centroids.
        centres = _reseed_centroids(points, means, k)
        moved = (
            lit(True)
            if candidate is None
            else col("cluster_no") != nearest_centroid(candidate)
        )
        means, n_moved = _cluster_means(
            points.withColumn("cluster_no", nearest_centroid(centres)), moved
        )
        if n_moved < CONVERGENCE_FRACTION * n_points:
            return candidate
        candidate = centres if len(means) == len(centres) else None
    raise RuntimeError(f"the clusters did not settle in {MAX_PASSES} passes")


def nearest_centroid(centres: np.ndarray) -> Column:
    """Return the zero-based index of the centroid closest to ``point``."""
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(centres: np.ndarray) -> Column:
    terms = " + ".join(
        f"pow(point[{n}] - centre[{n}], 2)" for n in range(len(FEATURES))
    )
    centroid_array = constant_array(centres.tolist(), "array<double>")
    return call_function("transform", centroid_array, expr(f"centre -> {terms}"))


def _cluster_means(assignments: DataFrame, moved: Column) -> tuple[np.ndarray, int]:
    """Return the mean of each non-empty cluster and the number of points matching ``moved``."""
    mean = array(*(avg(col("point")[n]) for n in range(len(FEATURES))))
    cluster_stats = assignments.groupBy("cluster_no").agg(mean, count_if(moved))
    _, means, n_moved = zip(*sorted(cluster_stats.collect()))
    return np.array(means), sum(n_moved)


def _reseed_centroids(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Reseed empty clusters with the points farthest from the existing centroids.

    Stops early if every point already coincides with a centroid.
    """
    while len(centres) < k:
        min_distance = array_min(_squared_distances(centres))
        ((distance, farthest),) = points.agg(
            F.max(struct(min_distance, "point"))
        ).first()
        if distance < MIN_SPREAD**2:
            break
        centres = np.vstack([centres, farthest])
    return centres


def cluster_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group assets into up to ``N_CLUSTERS`` clusters; save centroids and scaling parameters."""
    features = materialize(asset_features(read_table(spark, data_dir, "price_history")))
    n_assets, means, stddevs = features.agg(
        count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if not n_assets:
        return features.withColumn("cluster_no", lit(0))

    standardised = (
        (col(name) - mean) / stddev if stddev >= MIN_SPREAD else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    )
    points = features.withColumn("point", array(*standardised))
    centres = fit_centroids(points, n_assets, N_CLUSTERS)
    RecordLog(spark, f"{resolve_output_dir(spark, out_dir, 'clusters')}/model").add(
        {
            "features": FEATURES,
            "means": means,
            "spreads": stddevs,
            "centres": centres.tolist(),
        }
    )
    return points.withColumn("cluster_no", nearest_centroid(centres)).drop("point")
