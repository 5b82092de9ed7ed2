"""Helpers for building small test inputs and collecting results as plain Python values."""

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickfold.schemas import TABLES
from tickfold.sources.tables import table_path

START = datetime(2024, 8, 7, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
        for i, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows and a flat Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_table_file(data_dir, name: str, rows: list[tuple]) -> str:
    """Append ``rows`` as a new Parquet file to a table in ``data_dir`` and return the table path."""
    path = table_path(data_dir, name)
    os.makedirs(path, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[name], rows),
        f"{path}/{len(os.listdir(path)):04d}.parquet",
    )
    return path


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with UTC timestamps."""
    selected_df = df.select(*columns or df.columns)
    table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark session config for the duration of the block and unset it on exit."""
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def quote(asset, price=None, timestamp: datetime | None = None, **fields) -> dict:
    """Build a quote in the market API's response format."""
    iso_timestamp = timestamp and timestamp.isoformat()
    return {
        "id": asset,
        "current_price": price,
        "last_updated": iso_timestamp,
        **fields,
    }


def make_message(
    offset: int, content: dict | bytes | None, topic: str = "crypto_bitcoin"
) -> tuple:
    """Build a message log row that arrives ``offset`` seconds after ``START``."""
    payload = json.dumps(content).encode() if isinstance(content, dict) else content
    return topic, 0, offset, at(seconds=offset), payload


def make_tick(
    tick_seq: int, timestamp: datetime | None, price: float | None, asset: str = "a"
) -> tuple:
    """Build a decoded tick row in batch 0 whose quote has only an asset ID, price and timestamp."""
    return tick_seq, 0, asset, None, None, price, None, None, timestamp
