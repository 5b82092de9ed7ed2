"""Skew-resistant window functions that spread hot keys across tasks.

A plain ``Window.partitionBy("currency")`` sends every bitcoin row to one task. A ``Series`` instead
splits such a hot key into consecutive slices, evaluates the window within each slice, and merges
the results using a few rows per slice. Every other key is a single slice and needs no merge step.
The results match those of the plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log,
    max_by,
    rank,
    struct,
    when,
    zeroifnull,
)

from tickfold.functions.columns import ColumnOrName, any_of
from tickfold.functions.numbers import floor_div
from tickfold.operators.cuts import find_slice_boundaries, as_integer
from tickfold.session import task_count, required_shuffle_tasks

Aggregate = Callable[[ColumnOrName], Column]

SLICES_PER_TASK = 8
NUMBERS_PER_SLICE = 64

# Sorting and grouping a narrow row takes up to a kilobyte of memory. That is far more than its
# shuffle size, which Spark would otherwise use to size the tasks.
ROWS_PER_TASK = 500_000

_SLICE = "_slice"
_IS_CUT = "_is_cut"
_EARLIER_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate of ``value`` over a series.

    Each slice receives a carry value: the aggregate of all preceding slices or of the whole key, or
    null if the key is not split. ``finish`` computes the result from it and the slice's window.
    """

    value: ColumnOrName
    aggregate: Aggregate
    finish: Callable[[Column, WindowSpec], Column]
    whole_key: bool = False


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Compute the cumulative sum of a non-null ``value``, including the current row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda carry, window: zeroifnull(carry) + F.sum(value).over(window),
    )


def preceding_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over preceding rows. Duplicate rows may tie and are accumulated one by one."""

    def finish(carry: Column, window: WindowSpec) -> Column:
        slice_sum = F.sum(value).over(window.rowsBetween(*_EARLIER_ROWS))
        return zeroifnull(carry) + zeroifnull(slice_sum)

    return RunningAggregate(value, F.sum, finish)


def running_rank() -> RunningAggregate:
    """Compute the 1-based rank of each row in its series. Tied rows share a rank."""
    return RunningAggregate(
        lit(1), F.sum, lambda carry, window: zeroifnull(carry) + rank().over(window)
    )


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Compute the maximum ``value`` over preceding rows; null for the first row."""

    def finish(carry: Column, window: WindowSpec) -> Column:
        return greatest(carry, F.max(value).over(window.rowsBetween(*_EARLIER_ROWS)))

    return RunningAggregate(value, F.max, finish)


def previous(value_col: str, order_by: str) -> RunningAggregate:
    """Lag a non-null column by one row. If that is all, ``Series.with_shifted`` is cheaper."""

    def finish(carry: Column, window: WindowSpec) -> Column:
        return coalesce(lag(value_col).over(window), carry[value_col])

    return RunningAggregate(struct(order_by, value_col), F.max, finish)


def key_total(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over all rows with the same key as the current row."""

    def finish(total: Column, window: WindowSpec) -> Column:
        return coalesce(total, F.sum(value).over(window.rowsBetween(*_ALL_ROWS)))

    return RunningAggregate(value, F.sum, finish, whole_key=True)


@dataclass(frozen=True)
class Series:
    """A sliced window specification, partitioned by ``keys`` and sorted by ``order``.

    Keys must be non-null, and ``order`` must be unique within a key except when ranking.
    ``slice_no`` must be non-decreasing in that order, and constant within each key for which
    ``is_cut`` is false. Slices are distributed across ``n_tasks`` tasks, or as many as Spark
    chooses if unset. The choice of slices and tasks affects only load balancing.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    slice_no: Column
    is_cut: Column = field(default_factory=lambda: lit(True))
    n_tasks: int | None = None

    @classmethod
    def by_quantiles(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size_hint: int | None = None,
    ) -> "Series":
        """Build a series ordered by integers or timestamps, splitting hot keys evenly.

        Scans the keys and the first two sort columns, so ``rows`` should be the cheapest DataFrame
        that has them. Where many rows share a value of the first, they are sliced by the second.
        Slice and task counts scale with the row count to keep per-task memory bounded.
        Pass an upper bound on the row count as ``size_hint`` to avoid a ``count()``.
        """
        n_rows = rows.count() if size_hint is None else size_hint
        n_tasks = required_shuffle_tasks(rows.sparkSession, n_rows, ROWS_PER_TASK)
        sort_keys = [as_integer(rows, name) for name in order_by[:2]]
        primary, *secondary = find_slice_boundaries(
            rows, sort_keys, _slice_count(rows, n_tasks), keys
        )
        slice_no = primary.slice_no()
        if secondary:
            n_slices = len(secondary[0].points) + 1
            subslice_no = when(primary.on_point(), secondary[0].slice_no()).otherwise(
                n_slices
            )
            slice_no = slice_no * (n_slices + 1) + subslice_no
        return cls(keys, order_by, slice_no, primary.is_cut, n_tasks)

    @classmethod
    def by_size(
        cls, rows: DataFrame, keys: Sequence[str], size: Column, *tiebreakers: str
    ) -> "Series":
        """Build a series ordered by a positive ``size``, descending, with evenly filled slices."""
        (boundaries,) = find_slice_boundaries(
            rows, [-floor(log(size) * 1e12)], _slice_count(rows)
        )
        return cls(keys, [size.desc(), *tiebreakers], boundaries.slice_no())

    @classmethod
    def by_number(cls, counter_col: str) -> "Series":
        """Build an unkeyed series with one row per counter value, such as an hour or batch id."""
        return cls([], [counter_col], floor_div(counter_col, NUMBERS_PER_SLICE))

    def without_ties(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Deduplicate ``rows`` by aggregating on the key and sort columns, for the other methods.

        The result is partitioned by key and slice, so those methods avoid another shuffle.
        """
        partitioned = self._shuffled(rows.withColumn(_SLICE, self.slice_no))
        is_split = F.max(self.is_cut).alias(_IS_CUT)
        return partitioned.groupBy(*self.keys, _SLICE, *self.order).agg(
            *aggregates, is_split
        )

    def with_running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates, seeding each slice with the totals of the preceding slices."""
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)

        def compute_carry(name: str, spec: RunningAggregate) -> Column:
            frame = _ALL_ROWS if spec.whole_key else _EARLIER_ROWS
            return spec.aggregate(name).over(key_window.rowsBetween(*frame))

        carry_values = (
            self._sliced(rows)
            .filter(_IS_CUT)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in columns.items()
                )
            )
            .withColumns(
                {name: compute_carry(name, spec) for name, spec in columns.items()}
            )
        )
        slice_window = self._in_slice()
        results = {
            name: spec.finish(col(name), slice_window) for name, spec in columns.items()
        }
        joined = self._dealt(rows).join(carry_values, [*self.keys, _SLICE], "left")
        return joined.withColumns(results).drop(_SLICE, _IS_CUT)

    def with_shifted(self, rows: DataFrame, **columns: tuple[str, int]) -> DataFrame:
        """Add lead/lag columns: ``name=(column, n)`` leads by n rows, or lags if n is negative.

        The source columns must not contain nulls. Most rows are resolved within their own slice;
        only rows near a slice boundary go through a window over the whole key.
        """
        max_offset = max(abs(offset) for _, offset in columns.values())
        slice_window = self._in_slice()
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)

        def shift(source: str, offset: int, window: WindowSpec) -> Column:
            return (lead(source, offset) if offset > 0 else lag(source, -offset)).over(
                window
            )

        near_boundary = any_of(
            shift(_SLICE, n, slice_window).isNull() for n in (max_offset, -max_offset)
        )
        slice_cols = {
            name: shift(*spec, slice_window) for name, spec in columns.items()
        }
        slice_cols["_edge"] = col(_IS_CUT) & near_boundary
        filled_cols = {
            name: coalesce(name, shift(*spec, key_window))
            for name, spec in columns.items()
        }

        sliced = self._dealt(rows)
        interior_rows = sliced.withColumns(slice_cols).filter("NOT _edge")
        boundary_rows = (
            sliced.filter(_IS_CUT)
            .withColumns(slice_cols)
            .filter("_edge")
            .withColumns(filled_cols)
        )
        return interior_rows.unionByName(boundary_rows).drop(_SLICE, _IS_CUT, "_edge")

    def runs(
        self,
        rows: DataFrame,
        run_cols: Sequence[str],
        **aggregates: tuple[Aggregate, ColumnOrName],
    ) -> DataFrame:
        """Collapse consecutive rows with equal ``run_cols`` into runs (gaps and islands).

        Each run is one row with the keys, ``run_cols``, ``run_start``, ``run_end``, ``next_start``
        (null for the last run), ``run_length`` and ``aggregates``, which must be min, max or sum.
        """
        (time_col,) = self.order
        aggregates |= {
            "run_start": (F.min, time_col),
            "run_end": (F.max, time_col),
            "run_length": (F.sum, lit(1)),
        }
        run_value = struct(*run_cols)

        slice_window = self._in_slice()
        partial_run_window = Window.partitionBy(*self.keys, _SLICE).orderBy("_piece")
        partial_runs = (
            self._dealt(rows)
            .withColumn(
                "_starts", ~run_value.eqNullSafe(lag(run_value).over(slice_window))
            )
            .withColumn("_piece", count_if("_starts").over(slice_window))
            .groupBy(*self.keys, _SLICE, "_piece", *run_cols)
            .agg(
                *(
                    agg_fn(source).alias(name)
                    for name, (agg_fn, source) in aggregates.items()
                ),
                F.max(_IS_CUT).alias(_IS_CUT),
            )
            .withColumn("next_start", lead("run_start").over(partial_run_window))
        )

        # Only the first and last partial runs of a slice can belong to a run that spans slices.
        is_first = col("_piece") == 1
        at_boundary = col(_IS_CUT) & (is_first | col("next_start").isNull())
        key_window = Window.partitionBy(*self.keys).orderBy("run_start")
        merged_runs = (
            partial_runs.filter(at_boundary)
            .withColumn(
                "_starts",
                ~(is_first & run_value.eqNullSafe(lag(run_value).over(key_window))),
            )
            .withColumn(
                "next_start", coalesce("next_start", lead("run_start").over(key_window))
            )
            .withColumn("_run", count_if("_starts").over(key_window))
            .groupBy(*self.keys, "_run", *run_cols)
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()),
                max_by("next_start", "run_start").alias("next_start"),
            )
        )
        output_cols = [*self.keys, *run_cols, *aggregates, "next_start"]
        return (
            partial_runs.filter(~at_boundary)
            .select(output_cols)
            .unionByName(merged_runs.select(output_cols))
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if _SLICE in rows.columns:
            return rows
        return rows.withColumns({_SLICE: self.slice_no, _IS_CUT: self.is_cut})

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Slice and repartition rows for a window. Without ``n_tasks``, the window shuffles."""
        if self.n_tasks and _SLICE not in rows.columns:
            return self._shuffled(self._sliced(rows))
        return self._sliced(rows)

    def _shuffled(self, sliced: DataFrame) -> DataFrame:
        if self.n_tasks:
            return sliced.repartition(self.n_tasks, *self.keys, _SLICE)
        return sliced.repartition(*self.keys, _SLICE)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)


def _slice_count(rows: DataFrame, n_tasks: int | None = None) -> int:
    return SLICES_PER_TASK * (n_tasks or task_count(rows.sparkSession))
