"""Compute exact medians of groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, percentile_approx

from tickfold.functions.columns import all_not_null
from tickfold.operators.joins import Lookup
from tickfold.session import task_count
from tickfold.workspace import materialize

MIN_ACCURACY = 10_000


def exact_medians(
    df: DataFrame,
    key: str | Sequence[str],
    value_col: str,
    accuracy: int | None = None,
    *,
    is_large: Column | None = None,
    with_extremes: bool = False,
) -> DataFrame:
    """Return the ``median`` and ``n_values`` of non-null ``value_col`` per non-null ``key``.

    Spark's built-in ``median`` collects all distinct values of a group in one buffer. Here, a
    quantile sketch first bounds the median; a second pass counts the values on either side and
    sorts only the distinct values within the bounds, about ``8 / accuracy`` of the group. By
    default that is less than one task's share, regardless of cluster size.

    Sketching saves no space on small groups. If ``is_large``, a predicate on the key, is given,
    only matching groups are sketched and the rest are fully sorted, with the same result.
    ``with_extremes`` adds each group's minimum (``least``) and maximum (``greatest``).
    """
    accuracy = accuracy or max(MIN_ACCURACY, 16 * task_count(df.sparkSession))
    keys = [key] if isinstance(key, str) else list(key)
    is_large = lit(True) if is_large is None else is_large
    values = df.select(*keys, col(value_col).alias("value")).filter(
        all_not_null(*keys, "value")
    )
    small_group_bins = values.filter(~is_large).withColumn("n", lit(1))
    bins = _bins_around_middle(values.filter(is_large), keys, accuracy).unionByName(
        small_group_bins
    )

    value_window = Window.partitionBy(*keys).orderBy("value")
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = bins.withColumns(
        {
            "upto": F.sum("n").over(running_window),
            "next_value": lead("value").over(value_window),
            "n_values": F.sum("n").over(group_window),
            "least": F.min("value").over(group_window),
            "greatest": F.max("value").over(group_window),
        }
    )
    median_bins = ranked.filter("2 * (upto - n) < n_values AND 2 * upto >= n_values")
    median_expr = "(value + if(2 * upto > n_values, value, next_value)) / 2 AS median"
    min_max_cols = ["least", "greatest"] if with_extremes else []
    return median_bins.select(*keys, "n_values", expr(median_expr), *min_max_cols)


def _bins_around_middle(values: DataFrame, keys: list[str], accuracy: int) -> DataFrame:
    """Reduce each group to bins of ``n`` values, exact near the median and at the min and max."""
    margin = 4 / accuracy
    percentiles = [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)]
    group_stats = values.groupBy(keys).agg(
        percentile_approx("value", percentiles, accuracy).alias("at"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    bounds = group_stats.selectExpr(
        *keys, "least", "at[0] AS low", "at[1] AS high", "greatest"
    )

    # Values between a median bound and the min or max form one bin per side, represented by the
    # value closest to the bound. In a small group, that can be one of the two middle values.
    below = "least < value AND value < low"
    above = "high < value AND value < greatest"
    side = expr(f"CASE WHEN {below} THEN -1 WHEN {above} THEN 1 ELSE 0 END")
    return (
        Lookup(materialize(bounds), keys)
        .join(values)
        .withColumn("side", side)
        .groupBy(*keys, "side", expr("if(side = 0, value, NULL)").alias("inside"))
        .agg(
            count("*").alias("n"),
            expr("if(side < 0, max(value), min(value))").alias("value"),
        )
        .drop("side", "inside")
    )
