"""Aggregate the intervals that cover each point without a range join.

Adding a value at its interval's start and subtracting it at the end would be simpler, but one
extreme outlier would permanently corrupt the floating-point running sum. Instead, each interval
is split into aligned blocks of 1, 2, 4, ... points, as in a segment tree. Values are summed per
block, and each point sums the blocks that contain it, one per level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, sequence, zeroifnull


def interval_totals_at_points(
    intervals: DataFrame, points: DataFrame, max_length: int
) -> DataFrame:
    """Count (``n_intervals``) and sum the ``value`` (``total``) of intervals at each ``point``.

    Each interval covers the integers from ``first`` to ``last`` inclusive and must span at most
    ``max_length`` of them. ``points`` must be distinct.
    """
    # At each level, the blocks contained in an interval merge pairwise into blocks of the next
    # level, except for an odd-numbered first block and an even-numbered last block.
    block_totals = (
        intervals.selectExpr(
            "*", "explode(sequence(0, length(bin(last - first + 1)) - 1)) level"
        )
        .selectExpr(
            "level",
            "value",
            "shiftright(first - 1, level) + 1 AS low",
            "shiftright(last + 1, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "level",
            "value",
            "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 0, high, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy("level", "block")
        .agg(count("*").alias("n_intervals"), F.sum("value").alias("total"))
    )
    levels = explode(sequence(lit(0), lit(max_length.bit_length() - 1)))
    point_levels = points.select("point", levels.alias("level"))
    return (
        point_levels.withColumn("block", expr("shiftright(point, level)"))
        .join(block_totals, ["level", "block"], "left")
        .groupBy("point")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("n_intervals", "total"))
        )
    )
