"""Return correlations between assets that share a watchlist.

Correlations are computed per watchlist with NumPy to avoid materializing a row per pair and hour.
Large watchlists are hash-partitioned into parts, and each pair of parts forms one tile. A task
therefore holds the returns of at most a few hundred assets, regardless of watchlist size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from tickfold.operators.components import connected_components
from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import MIN_SHARED_HOURS, hourly_return_lists, priced_rows
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize

LINK_CORRELATION = 0.6
ASSETS_PER_PART = 128

_CELLS_PER_CHUNK = 100_000
_PAIR = "one string, other string, n_hours bigint, correlation double"


def watchlist_tiles(watchlists: DataFrame, part_size: int) -> DataFrame:
    """Assign each ``currency`` a ``part`` and emit a row per tile (``low``, ``high``) it is in.

    Watchlists are deduplicated by a 128-bit hash of their contents.
    """
    entries = watchlists.selectExpr("collector_id", "asset_id AS currency").distinct()
    hashes = [
        bit_xor(xxhash64(lit(n), "currency")).alias(f"hash_{n}") for n in range(2)
    ]
    distinct_watchlists = (
        entries.groupBy("collector_id")
        .agg(ceil(count("*") / part_size).alias("n_parts"), *hashes)
        .groupBy("n_parts", "hash_0", "hash_1")
        .agg(F.min("collector_id").alias("collector_id"))
    )
    return (
        entries.join(distinct_watchlists, "collector_id")
        .withColumn("part", expr("pmod(xxhash64(currency), n_parts)"))
        .withColumn("other", expr("explode(sequence(0, n_parts - 1))"))
        .selectExpr(
            "collector_id",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
            "part",
            "currency",
        )
    )


def pair_correlations(
    history: DataFrame,
    watchlists: DataFrame,
    at_least: float | None = None,
    part_size: int = ASSETS_PER_PART,
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns for each pair that shares a watchlist.

    Only overlapping hours are used, and a pair needs at least ``MIN_SHARED_HOURS`` of them. The
    correlation is null if either series is constant over those hours. If ``at_least`` is set, pairs
    that do not reach that correlation are filtered out before the final shuffle.
    """
    returns = materialize(hourly_return_lists(history))
    tiles = Lookup(returns, ["currency"]).join(watchlist_tiles(watchlists, part_size))
    pairs = tiles.groupBy("collector_id", "low", "high").applyInArrow(
        _make_tile_correlator(), _PAIR
    )
    if at_least is not None:
        pairs = pairs.filter(col("correlation") >= at_least)
    return pairs.groupBy(
        least("one", "other").alias("currency_a"),
        greatest("one", "other").alias("currency_b"),
    ).agg(F.max("n_hours").alias("n_hours"), F.max("correlation").alias("correlation"))


def _make_tile_correlator() -> Callable[[pa.Table], pa.Table]:
    """Build the per-tile correlation UDF as a closure so executors need not import this package."""

    def mean_centre(values: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        # Subtract one of the series' own values first so a constant series becomes exactly zero.
        baseline = np.take_along_axis(
            values, overlap.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(overlap, values - baseline, 0.0)
        return (
            shifted - (shifted.sum(axis=1) / overlap.sum(axis=1))[:, None]
        ) * overlap

    def pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = ~(np.isnan(left) | np.isnan(right))
        x = mean_centre(left, overlap)
        y = mean_centre(right, overlap)
        with np.errstate(invalid="ignore"):
            return np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))

    def correlate_tile(tile: pa.Table) -> pa.Table:
        bars = tile["bars"].combine_chunks()
        hours, hour_idx = np.unique(bars.flatten(), return_inverse=True)
        returns = np.full((tile.num_rows, len(hours)), np.nan)
        returns[bars.value_parent_indices(), hour_idx] = pc.list_flatten(
            tile["returns"]
        )

        observed = (~np.isnan(returns)).astype(float)
        n_hours = (observed @ observed.T).astype(np.int64)
        part = tile["part"].to_numpy()
        in_tile = (part[:, None] != part) | tile["low"].equals(tile["high"])
        left_idx, right_idx = np.nonzero(
            np.triu(in_tile & (n_hours >= MIN_SHARED_HOURS), 1)
        )

        n_chunks = len(left_idx) * len(hours) // _CELLS_PER_CHUNK + 1
        chunks = zip(
            np.array_split(left_idx, n_chunks), np.array_split(right_idx, n_chunks)
        )
        correlations = np.concatenate(
            [pearson(returns[i], returns[j]) for i, j in chunks]
        )
        return pa.table(
            {
                "one": tile["currency"].take(left_idx),
                "other": tile["currency"].take(right_idx),
                "n_hours": n_hours[left_idx, right_idx],
                "correlation": pa.array(correlations, mask=np.isnan(correlations)),
            }
        )

    return correlate_tile


def correlated_groups(
    history: DataFrame, watchlists: DataFrame, threshold: float = LINK_CORRELATION
) -> DataFrame:
    """Assign each quoted currency to a connected component, identified by its lowest member id.

    An edge connects two currencies that share a watchlist and have a correlation of at least
    ``threshold``. A currency with no edges forms its own group.
    """
    edges = pair_correlations(history, watchlists, at_least=threshold)
    members = connected_components(edges, "currency_a", "currency_b")
    sizes = members.groupBy("root").agg((count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", col("root"))
    components = Lookup(sizes, ["root"]).join(members).unionByName(roots)
    assets = priced_rows(history).select("currency").distinct()
    return assets.join(components, col("currency") == col("node"), "left").selectExpr(
        "currency",
        "coalesce(root, currency) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of assets on the same watchlist to reveal poor diversification."""
    history = read_table(spark, data_dir, "price_history")
    return pair_correlations(history, read_table(spark, data_dir, "watchlists"))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into connected components of strongly correlated watchlist pairs."""
    history = read_table(spark, data_dir, "price_history")
    return correlated_groups(history, read_table(spark, data_dir, "watchlists"))
