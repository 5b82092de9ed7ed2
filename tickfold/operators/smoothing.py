"""Parallel exponential smoothing of long series.

The recurrence ``y[i] = w * x[i] + (1 - w) * y[i - 1]`` unrolls into a sum in which every input
decays by ``1 - w`` per row. A series is split into blocks of ``BLOCK`` rows. Within a block, that
sum is a running sum; across blocks, each block's final value is propagated to all later blocks that
it can still affect in double precision.
"""

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, explode, lit, pmod, sequence, when

from tickfold.functions.numbers import floor_div

BLOCK = 1024

# Decay factors across one block must stay well within the range of a double.
MAX_WEIGHT = 0.5


@dataclass(frozen=True)
class Smoothing:
    """Exponential smoothing of ``value`` with factor ``weight``, seeded at position ``start``."""

    value: str
    weight: float
    start: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.weight <= MAX_WEIGHT:
            raise ValueError(f"weight must be above 0 and at most {MAX_WEIGHT}")

    def decay(self, n_rows: Column) -> Column:
        """Return the decay factor ``(1 - weight) ** n_rows``."""
        return exp(n_rows * math.log1p(-self.weight))

    def input_at(self, position: Column) -> Column:
        """Return the weighted input of the row at ``position``; the seed row has weight 1."""
        weight = when(position == self.start, 1.0).when(
            position > self.start, self.weight
        )
        return col(self.value) * weight


def with_smoothed(
    df: DataFrame, key: str, position_col: str, **columns: Smoothing
) -> DataFrame:
    """Add smoothed columns. ``position_col`` must number the rows 1, 2, ... within each ``key``."""
    row_no = col(position_col)
    row_offset = pmod(row_no, lit(BLOCK))
    terms = {f"_{name}_term": spec for name, spec in columns.items()}

    # Each term is a row's weighted input, rescaled to the midpoint of its block.
    blocks = df.withColumns(
        {
            term: s.input_at(row_no) * s.decay(BLOCK // 2 - row_offset)
            for term, s in terms.items()
        }
        | {"_block": floor_div(row_no, BLOCK)}
    )
    blocks_ahead = col("_ahead")
    carry_values = (
        blocks.groupBy(key, "_block")
        .agg(
            F.max(row_offset).alias("_filled_to"),
            *(F.sum(term).alias(term) for term in terms),
        )
        .filter(col("_filled_to") == BLOCK - 1)
        .withColumn("_ahead", explode(sequence(lit(1), lit(_lookback_blocks(columns)))))
        .groupBy(key, (col("_block") + blocks_ahead).alias("_block"))
        .agg(
            *(
                F.sum(col(term) * spec.decay(blocks_ahead * BLOCK)).alias(name)
                for name, (term, spec) in zip(columns, terms.items())
            )
        )
    )
    block_window = Window.partitionBy(key, "_block").orderBy(position_col)
    smoothed = {
        name: (coalesce(name, lit(0.0)) + F.sum(term).over(block_window))
        * spec.decay(row_offset - BLOCK // 2)
        for name, (term, spec) in zip(columns, terms.items())
    }
    joined = blocks.join(carry_values, [key, "_block"], "left")
    return joined.withColumns(smoothed).drop("_block", *terms)


def _lookback_blocks(columns: dict[str, Smoothing]) -> int:
    """Return the number of blocks after which even the slowest decay factor underflows."""
    min_weight = min(spec.weight for spec in columns.values())
    return math.ceil(math.log(sys.float_info.min) / (BLOCK * math.log1p(-min_weight)))
