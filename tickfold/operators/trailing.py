"""Compute rolling aggregates over a trailing time window, in parallel and in linear time.

A sliding range frame would send each key to one task and re-aggregate the whole window for every
row. Instead, time is split into slices that repeat once per span (the window duration), and each
window has three parts: a prefix of the row's own slice, the full slices before it, and a suffix of
the slice one span earlier. The first is a running aggregate and the second comes from per-slice
aggregates. For the third, every row is replicated one span ahead. Only hot keys need more than one
slice per span.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    zeroifnull,
)

from tickfold.functions.clock import period_no
from tickfold.functions.numbers import floor_div
from tickfold.operators.cuts import SliceBoundaries, find_slice_boundaries
from tickfold.session import task_count

_STATS = {"count": count, "sum": F.sum, "min": F.min, "max": F.max}
_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def periodic_slice_boundaries(
    df: DataFrame, time_col: str, span: int, keys: Sequence[str] = ()
) -> SliceBoundaries:
    """Find slice boundaries on the time offset within a ``span``, for all rows or hot ``keys``."""
    n_slices = max(2, task_count(df.sparkSession))
    return find_slice_boundaries(
        df, [pmod(unix_micros(time_col), lit(span))], n_slices, keys
    )[0]


def trailing_stats(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    span: int,
    boundaries: SliceBoundaries,
) -> DataFrame:
    """Compute the rolling ``count``, ``sum``, ``min`` and ``max`` of ``value_col`` over ``span``.

    ``df`` must have one non-null value per key and timestamp. The window start is exclusive.
    ``span`` is in microseconds, and ``boundaries`` come from ``periodic_slice_boundaries``.
    """
    n_slices = max(2, len(boundaries.points) + 1)
    slice_no = period_no(time_col, span) * n_slices + boundaries.slice_no()
    sliced = df.select(
        key,
        time_col,
        value_col,
        slice_no.alias("_slice"),
        boundaries.position.alias("_place"),
    )
    replicated = sliced.selectExpr(
        key,
        time_col,
        "_place",
        f"stack(2, _slice, {value_col}, NULL, _slice + {n_slices}, NULL, {value_col})"
        f" AS (_slice, {value_col}, _echo)",
    )

    slice_stats = (
        sliced.filter(boundaries.is_cut)
        .groupBy(key, "_slice")
        .agg(
            struct(
                *(agg_fn(value_col).alias(name) for name, agg_fn in _STATS.items())
            ).alias("_own")
        )
    )

    slice_window = Window.partitionBy(key, "_slice")
    prefix = slice_window.orderBy("_place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix = slice_window.orderBy(desc("_place")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    stat_cols = {
        name: _merge_stat(
            name,
            agg_fn("_echo").over(suffix),
            col(name),
            agg_fn(value_col).over(prefix),
        )
        for name, agg_fn in _STATS.items()
    }
    return (
        replicated.join(
            _full_slice_stats(slice_stats, key, n_slices), [key, "_slice"], "left"
        )
        .withColumns(stat_cols)
        .filter(col(value_col).isNotNull())
        .select(key, time_col, value_col, *_STATS)
    )


def _full_slice_stats(slice_stats: DataFrame, key: str, n_slices: int) -> DataFrame:
    """For each slice, aggregate all slices strictly between it and the same slice one span earlier.

    Slice aggregates are replicated like rows, so this is linear for any number of slices per span.
    """
    replicated = slice_stats.selectExpr(
        key,
        f"stack(2, _slice, _own, NULL, _slice + {n_slices}, NULL, _own) AS (_slice, _own, _echo)",
    )
    span_window = Window.partitionBy(key, "_span")
    prefix = span_window.orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    suffix = span_window.orderBy(desc("_slice")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    stat_cols = {
        name: _merge_stat(
            name,
            merge_fn(f"_echo.{name}").over(suffix),
            merge_fn(f"_own.{name}").over(prefix),
        )
        for name, merge_fn in _MERGE.items()
    }
    with_span = replicated.withColumn("_span", floor_div("_slice", n_slices))
    return (
        with_span.withColumns(stat_cols)
        .filter("_own IS NOT NULL")
        .select(key, "_slice", *_STATS)
    )


def _merge_stat(name: str, *partials: Column) -> Column:
    if name == "min":
        return least(*partials)
    if name == "max":
        return greatest(*partials)
    return sum(map(zeroifnull, partials))
