"""Range partition boundaries that split ordered data into balanced slices, even under skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    get,
    lit,
    percentile_approx,
    unix_micros,
    when,
    xxhash64,
)

from tickfold.functions.columns import constant_array

# Target number of rows for a single task to sort.
ROWS_PER_SLICE = 10_000_000

# Boundaries affect only load balancing, not correctness, so a sample of this size is sufficient.
_SAMPLES_PER_SLICE = 256

# Minimum support accepted by Spark's freqItems.
_MIN_SHARE = 1e-4


@dataclass(frozen=True)
class SliceBoundaries:
    """Ascending boundary ``points`` over an integer ``position``. Any choice gives correct slices.

    Only keys matching ``is_cut`` are split; all rows of any other key are assigned to slice 0.
    """

    position: Column
    points: list[int]
    is_cut: Column

    def slice_no(self) -> Column:
        """Count the boundaries at or below the position by binary search; return 0 for null."""
        boundaries = constant_array(self.points, "bigint")
        steps = [2**power for power in reversed(range(len(self.points).bit_length()))]

        def advance(n: Column, step: Column) -> Column:
            return when(
                get(boundaries, n + step - 1) <= self.position, n + step
            ).otherwise(n)

        slice_index = aggregate(constant_array(steps, "int"), lit(0), advance)
        return when(self.is_cut, slice_index).otherwise(0)

    def on_point(self) -> Column:
        """Check if the position is a boundary, as is any value frequent enough to fill a slice."""
        return (
            get(constant_array(self.points, "bigint"), self.slice_no() - 1)
            == self.position
        )


def find_slice_boundaries(
    df: DataFrame, positions: list[Column], min_slices: int, keys: Sequence[str] = ()
) -> list[SliceBoundaries]:
    """Compute boundaries per position for ``min_slices`` slices, or more per ``ROWS_PER_SLICE``.

    If ``keys`` is given, only hot keys are split. Also splitting a long tail of small keys would
    produce about as many slices as rows.
    """
    should_split, n_rows = (
        hot_keys(df, keys, min_slices) if keys else (lit(True), df.count())
    )
    n_slices = max(min_slices, math.ceil(n_rows / ROWS_PER_SLICE))
    boundaries = quantiles(df.filter(should_split), positions, n_slices, n_rows)
    return [
        SliceBoundaries(position, points, should_split)
        for position, points in zip(positions, boundaries)
    ]


def hot_keys(df: DataFrame, keys: Sequence[str], n_slices: int) -> tuple[Column, int]:
    """Return a predicate for keys too large for one slice, and their total row count.

    A key is hot if its row count reaches ``1 / n_slices`` of the largest keys' combined rows, or
    ``ROWS_PER_SLICE``. Only those keys' hashes and counts are collected, at most one per slice.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_counts = df.groupBy(expr(key_hash)).count()
    top_counts = dict(key_counts.orderBy(desc("count")).take(n_slices))
    if len(top_counts) == n_slices and min(top_counts.values()) >= ROWS_PER_SLICE:
        top_counts = dict(key_counts.filter(col("count") >= ROWS_PER_SLICE).collect())
    threshold = min(sum(top_counts.values()) / n_slices, ROWS_PER_SLICE)
    hot_counts = {key: count for key, count in top_counts.items() if count >= threshold}
    condition = (
        f"{key_hash} IN ({', '.join(map(str, sorted(hot_counts)))})"
        if hot_counts
        else "false"
    )
    return expr(condition), sum(hot_counts.values())


def frequent_keys(df: DataFrame, keys: Sequence[str], max_keys: int) -> Column:
    """Return a predicate for up to ``max_keys`` keys, including all with support > 1 / max_keys.

    Unlike ``hot_keys``, this does not shuffle per-key counts, so it suits high-cardinality keys.
    ``max_keys`` is effectively capped at 10,000.
    """
    key_hash = xxhash64(*keys)
    frequent = df.select(key_hash.alias("key")).freqItems(
        ["key"], max(1 / max_keys, _MIN_SHARE)
    )
    return key_hash.isin(frequent.first()[0])


def quantiles(
    df: DataFrame, positions: list[Column], n_slices: int, n_rows: int
) -> list[list[int]]:
    """Return each position's distinct approximate quantiles for ``n_slices`` equal-sized slices."""
    positions_df = df.select(*(p.alias(f"_{n}") for n, p in enumerate(positions)))
    if n_rows > _SAMPLES_PER_SLICE * n_slices:
        positions_df = positions_df.sample(
            _SAMPLES_PER_SLICE * n_slices / n_rows, seed=0
        )
    probabilities = constant_array([n / n_slices for n in range(1, n_slices)], "double")
    sketches = (
        percentile_approx(name, probabilities, 4 * n_slices)
        for name in positions_df.columns
    )
    return [sorted(set(points or ())) for points in positions_df.agg(*sketches).first()]


def as_integer(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp column to epoch microseconds; return an integer column unchanged."""
    return (
        unix_micros(col_name)
        if dict(df.dtypes)[col_name] == "timestamp"
        else col(col_name)
    )
