"""Numeric expressions that safely handle NaN, infinity and zero in dirty data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    covar_pop,
    exp,
    get,
    lit,
    log,
    median,
    pmod,
    rint,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)

from tickfold.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers. Spark orders NaN above infinity, so it is excluded too."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite numbers greater than zero."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def log_ratio(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return ``ln(value / baseline)``. ``baseline`` must be positive or null."""
    return log(as_column(value) / as_column(baseline))


def sorted_median(values: ColumnOrName) -> Column:
    """Return the median of a sorted array, or null if empty. Even sizes average the middle two."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def binned_median(value: ColumnOrName) -> Column:
    """Approximate the median of a group's non-negative values to within 0.1 percent.

    The aggregation state is one count per logarithmic bin. Unlike a quantile sketch, the result is
    deterministic regardless of partitioning.
    """
    binned = exp(rint(log(value) * 1000) / 1000)
    return median(coalesce(binned, value))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike a zero-variance check."""
    return F.min(value) < F.max(value)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate non-null pairs into a Pearson correlation, or null if either column is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        try_divide(covar_pop(left, right), stddev_product),
    )
