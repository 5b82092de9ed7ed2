"""Synthetic test documents and pure Python reference implementations of shared operator logic."""

import os
import random
import re
import string
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_dataframe
from tickfold.statements import load_statement

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "size",
    "kept",
    "copies",
    "node",
    "label",
    "count",
    "weight",
    "rate",
    "target",
    "wanted",
    "found",
    "digest",
    "tokens",
    "host",
    "part",
    "speaker",
    "score",
    "date",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    data = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return make_dataframe(spark, DOCUMENT_SCHEMA, data)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with skewed word frequencies, as in natural language."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, in no particular order."""
    return df.toArrow().to_pylist()


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dictionaries."""
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql_on_documents(statement_name: str, docs: pa.Table) -> pa.Table:
    """Run a stored SQL statement on the given documents in DuckDB."""
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        return connection.sql(load_statement(statement_name)).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InPandas|InArrow", plan))
