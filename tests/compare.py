"""Helpers for comparing Spark and DuckDB query results as multisets of rows."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickfold.schemas import TABLES
from tickfold.sources.tables import table_path
from tickfold.statements import load_statement

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            files = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql_statement(name: str, data_dir: str) -> pa.Table:
    """Run a stored SQL statement in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame, exact: bool = False
) -> None:
    """Assert that two results have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(left, right, exact) for left, right in zip(row, expected_row)
        )
        assert matches, f"{row} != {expected_row} in {actual.column_names}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows with timestamps as microseconds, sorted by non-float columns first."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    normalised = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        normalised.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = normalised.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object, exact: bool) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        close = math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
        return (left == right if exact else close) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
