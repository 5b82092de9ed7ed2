"""Split a backlog into consecutive ranges, each small enough to cache and to retry."""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from tickfold.operators.cuts import quantiles, as_integer
from tickfold.session import task_count

MAX_ROWS_SETTING = "spark.tickfold.maxRowsPerCommit"


@dataclass(frozen=True)
class Range:
    """A half-open range ``[low, high)``, where a bound of ``None`` means unbounded.

    Timestamp bounds are in epoch microseconds. ``n_rows`` is the row count, if known.
    """

    low: int | None = None
    high: int | None = None
    of_times: bool = False
    n_rows: int | None = None

    def __str__(self) -> str:
        return f"{self.low}_to_{self.high}"

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Return whether the interval ``[start_col, end_col]`` overlaps this range."""
        lower_cond = (
            lit(True) if self.low is None else col(end_col) >= self._value(self.low)
        )
        return (
            lower_cond
            if self.high is None
            else lower_cond & (col(start_col) < self._value(self.high))
        )

    def holds(self, column: str) -> Column:
        """Return whether ``column`` is in the range, in a form that allows predicate pushdown."""
        return self.overlaps(column, column)

    def _value(self, bound: int) -> Column:
        return timestamp_micros(lit(bound)) if self.of_times else lit(bound)


def consecutive_ranges(df: DataFrame, column: str, rows_per_task: int) -> list[Range]:
    """Split all values of a non-null ``column`` into ascending ranges with similar row counts.

    Each range has about ``rows_per_task`` rows for each task of the session, unless
    ``spark.tickfold.maxRowsPerCommit`` overrides its size. Equal values stay in the same range.
    """
    spark = df.sparkSession
    max_rows = int(
        spark.conf.get(MAX_ROWS_SETTING, str(rows_per_task * task_count(spark)))
    )
    n_rows = df.count()
    if n_rows <= max_rows:
        return [Range(n_rows=n_rows)]
    (boundaries,) = quantiles(
        df, [as_integer(df, column)], math.ceil(n_rows / max_rows), n_rows
    )
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    return [
        Range(low, high, is_timestamp)
        for low, high in pairwise([None, *boundaries, None])
    ]
