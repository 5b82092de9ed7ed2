"""Validate results against their documented keys and schemas."""

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

_RESULTS_DOC = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
    encoding="utf-8"
)
_TABLE_ROW_PATTERN = re.compile(r"^\| `(\w+)` \| .+ \| (.+) \| (.+) \|$", re.MULTILINE)

DOCUMENTED_SCHEMAS = {
    name: (key, columns)
    for name, key, columns in _TABLE_ROW_PATTERN.findall(_RESULTS_DOC)
}


def assert_matches_documented_schema(name: str, result: pa.Table) -> None:
    """Check the names, types and order of a result's columns, and that its key is unique."""
    key, columns = DOCUMENTED_SCHEMAS[name]
    schema = from_arrow_schema(result.schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == columns
    )
    if key != "none":
        assert (
            result.group_by(key.split(", ")).aggregate([]).num_rows == result.num_rows
        )
