"""Context managers for staging large intermediate tables in temporary shared storage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickfold.workspace import scratch_folder

_LOW_FOOTPRINT_SETTINGS = {
    # Delete shuffle files after each step is written, so the largest step sets peak disk usage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batches to one text block, since the JVM and Python each buffer several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to use less disk and memory, without affecting results."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_SETTINGS}
    try:
        for name, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    The files are stored in a new shared directory that is deleted on exit, so materialize any
    result that is needed afterwards.
    """
    with frugal(spark), scratch_folder(spark) as folder:
        yield partial(_materialise, folder)


def _materialise(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
