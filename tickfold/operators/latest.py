"""Last-write-wins aggregation for upserts: the latest value of each column per key.

Each value is stored with the position of the row that set it. The aggregation is therefore a max,
which supports map-side combining and is unaffected by batching, input order or duplicates.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tickfold.functions.columns import any_of

Nulls = Literal["keep", "overwrite"]

DOCUMENT_KEY = "currency"
DOCUMENT_VALUES = ("timestamp", "price", "volume", "market_cap")
SET_BY = "set_by"


def keyed(quotes: DataFrame) -> DataFrame:
    """Return the quotes with a non-null document key."""
    return quotes.filter(col(DOCUMENT_KEY).isNotNull())


def latest_by_key(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    keys: Sequence[str] = (DOCUMENT_KEY,),
    values: Sequence[str] = DOCUMENT_VALUES,
    nulls: Nulls = "keep",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the latest values per key in ``df``, merged with the ``stored`` rows if given.

    With ``nulls="keep"``, each column takes its latest non-null value according to ``order_by``;
    with ``"overwrite"``, all values come from the latest row. The result contains the keys, the
    values and ``set_by``, which records each value's position. It can be passed back in as
    ``stored``; stored rows without positions are treated as older than all new rows.
    """
    if nulls not in ("keep", "overwrite"):
        raise ValueError(f"nulls must be 'keep' or 'overwrite', not {nulls!r}")
    if stored is not None:
        df = df.unionByName(stored, allowMissingColumns=True)

    def build_candidate(name: str) -> Column:
        position = struct(*order_by)
        if SET_BY in df.columns:
            position = coalesce(col(SET_BY)[name], position)
        candidate = struct(position.alias("position"), col(name).alias("value"))
        return when(col(name).isNotNull(), candidate) if nulls == "keep" else candidate

    latest = df.groupBy(*keys).agg(
        *(F.max(build_candidate(name)).alias(name) for name in values)
    )
    return latest.select(
        *keys,
        *(col(f"{name}.value").alias(name) for name in values),
        struct(*(col(f"{name}.position").alias(name) for name in values)).alias(SET_BY),
    )


def compare_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with the previous values as struct ``old`` and change type as ``action``.

    The action is ``inserted``, ``updated`` or ``unchanged``; null equals null and NaN equals NaN.
    """
    old_values = before.select(DOCUMENT_KEY, struct(*DOCUMENT_VALUES).alias("old"))
    has_changed = any_of(
        ~col(name).eqNullSafe(col(f"old.{name}")) for name in DOCUMENT_VALUES
    )
    action = when(col("old").isNull(), "inserted").when(has_changed, "updated")
    return after.join(old_values, DOCUMENT_KEY, "left").withColumn(
        "action", action.otherwise("unchanged")
    )
