"""Join a large table to a smaller lookup table on skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tickfold.session import task_count
from tickfold.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.tickfold.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_CELL = 16
_BYTES_PER_ELEMENT = 8


class Lookup:
    """A lookup table with few rows per key, reusable across joins with large tables.

    Its size is estimated once. If it fits within the broadcast limit, it is broadcast. Otherwise,
    the large side's hot keys are salted in proportion to their share of the rows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self._fits = size_in_bytes(table) <= int(limit)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self._fits:
            return rows.join(broadcast(self._table), self._keys, how)

        salt_counts = broadcast(self._salts_of_hot_keys(rows))
        n_salts = coalesce("_n_salts", lit(1))
        # Unlike a random salt, a hash-based salt is stable across task retries.
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        salted = rows.join(salt_counts, self._keys, "left").select(
            *rows.columns, pmod(row_hash, n_salts).alias("_salt")
        )
        table = self._table
        if how in ("left_semi", "left_anti"):
            # Deduplicate so a key that is hot on both sides is replicated only once per salt.
            table = table.select(*self._keys).distinct()
        replicated = table.join(salt_counts, self._keys, "left").select(
            *table.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def _salts_of_hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return the salt count for each key that exceeds one task's share of ``rows``.

        There are always fewer such keys than tasks.
        """
        key_counts = rows.groupBy(*self._keys).agg(count("*").alias("_rows"))
        rows_per_task = key_counts.agg(
            F.sum("_rows") / task_count(rows.sparkSession)
        ).scalar()
        salt_counts = key_counts.select(
            *self._keys, ceil(col("_rows") / rows_per_task).alias("_n_salts")
        )
        return materialize(salt_counts.filter("_n_salts > 1"))


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table of scalar columns and numeric arrays."""
    row_size = lit(_BYTES_PER_CELL * len(table.columns))
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_size += coalesce(octet_length(name), lit(0))
        elif dtype in ("array<double>", "array<bigint>"):
            row_size += coalesce(array_size(name), lit(0)) * _BYTES_PER_ELEMENT
        elif "<" in dtype:
            raise ValueError(f"cannot measure column {name} of type {dtype}")
    return table.agg(F.sum(row_size)).first()[0] or 0
