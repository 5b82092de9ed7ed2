"""Decode JSON quote payloads into typed ticks, with one output row per input row.

Decoding is permissive. A missing or mistyped field becomes null without affecting the others, and
text that is not a single complete JSON object yields an all-null tick. Nearly every payload takes
the fast path of a single typed parse; only the rest fall back to slower field-by-field parsing.
"""

from collections.abc import Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    substr,
    timestamp_micros,
    try_multiply,
    try_validate_utf8,
    when,
)

from tickfold.functions import json_text
from tickfold.functions.clock import SECOND
from tickfold.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    evaluate_once,
)
from tickfold.schemas import TICK_FIELDS

Fields = Mapping[str, str]

# Boolean columns that report decoding errors alongside the decoded fields.
ERROR_FLAGS = ("unreadable", "bad_number", "bad_time")

_INTEGER_PATTERN = r"\A-?\d+\z"


def payload_text(payload_col: str = "payload") -> Column:
    """Return the message payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col(payload_col).cast("string"))


def flatten(df: DataFrame, struct_col: ColumnOrName) -> DataFrame:
    """Add the fields of a struct to ``df`` as top-level columns.

    Using a generator stops Catalyst from inlining an expensive ``struct_col`` into later filters.
    """
    return df.select("*", inline(array(struct_col)))


def decode_quotes_with_flags(
    df: DataFrame, json_col: ColumnOrName, fields: Fields = TICK_FIELDS
) -> DataFrame:
    """Add the typed ``fields`` of the JSON object in ``json_col``, plus the ``ERROR_FLAGS``.

    ``fields`` maps each name to ``string``, ``double`` or ``timestamp``.
    """
    unsupported = set(fields.values()) - set(_READERS)
    if unsupported:
        raise ValueError(f"cannot decode fields of type {sorted(unsupported)}")
    steps = {"_text": as_column(json_col)} | _decoding_steps(
        df.sparkSession.sparkContext, *fields.items()
    )
    for name, expr in steps.items():
        df = df.withColumn(name, expr)
    return flatten(df, "_tick").drop(*steps)


def decode_quotes(
    df: DataFrame, json_col: ColumnOrName, fields: Fields = TICK_FIELDS
) -> DataFrame:
    """Add the typed ``fields`` of the JSON object in ``json_col``."""
    return decode_quotes_with_flags(df, json_col, fields).drop(*ERROR_FLAGS)


def decode_messages(messages: DataFrame, fields: Fields = TICK_FIELDS) -> DataFrame:
    """Replace each message's ``payload`` with its decoded fields. Supports batch and streaming."""
    return decode_quotes(messages, payload_text(), fields).drop("payload")


def _named_struct(values: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in values.items()))


def _fields_of_type(fields: Fields, dtype: str) -> list[str]:
    return [name for name in fields if fields[name] == dtype]


@lru_cache(maxsize=16)
def _decoding_steps(
    _context: SparkContext, *declared: tuple[str, str]
) -> dict[str, Column]:
    """Build the expressions that derive ``_tick`` from ``_text``, cached across micro-batches.

    A payload takes the fast path if it is a well-typed object with full ISO-8601 timestamps.
    """
    fields = dict(declared)
    ts_fields = _fields_of_type(fields, "timestamp")
    ddl = ", ".join(
        f"`{name}` {'string' if name in ts_fields else fields[name]}" for name in fields
    )
    raw, typed = col("_raw"), col("_plain")
    values = {name: raw[name] for name in fields}
    values |= {
        name: json_text.parse_full_iso_timestamp(raw[name]) for name in ts_fields
    }
    use_fast_path = raw.isNotNull() & all_of(
        typed[t].isNotNull() | raw[t].isNull() for t in ts_fields
    )
    return {
        "_frame": json_text.parse_with_envelope(
            "_text", f"struct<{ddl}>", allow_nan=False
        ),
        "_raw": json_text.framed_value(col("_frame")),
        "_plain": _named_struct(values | dict.fromkeys(ERROR_FLAGS, lit(False))),
        "_tick": when(use_fast_path, typed).otherwise(
            _decode_irregular_tick("_text", fields)
        ),
    }


def _decode_irregular_tick(json_col: ColumnOrName, fields: Fields) -> Column:
    """Decode arbitrary text into a tick, parsing each field according to its actual JSON type."""
    ddl = ", ".join(f"`{json_text.STRING_MARKER}{name}` string" for name in fields)
    marked = json_text.parse_json_strict(
        json_text.mark_strings(json_col), f"struct<{ddl}>"
    )
    return evaluate_once(marked, lambda parsed: _read_marked(parsed, fields))


def _read_marked(parsed: Column, fields: Fields) -> Column:
    raw = {name: parsed[json_text.STRING_MARKER + name] for name in fields}
    values = {name: _READERS[dtype](raw[name]) for name, dtype in fields.items()}

    def parse_failed(name: str) -> Column:
        return raw[name].isNotNull() & values[name].isNull()

    double_fields = _fields_of_type(fields, "double")
    ts_fields = _fields_of_type(fields, "timestamp")
    error_flags = {
        "unreadable": parsed.isNull(),
        "bad_number": any_of(map(parse_failed, double_fields)),
        "bad_time": any_of(
            parse_failed(name) & ~raw[name].rlike(_INTEGER_PATTERN)
            for name in ts_fields
        ),
    }
    return _named_struct(values | error_flags)


def _read_time(value: Column) -> Column:
    """Parse a timestamp from an ISO-8601 string or integer epoch seconds."""
    epoch_ts = timestamp_micros(try_multiply(value.try_cast("long"), lit(SECOND)))
    iso_ts = json_text.parse_iso_timestamp(substr(value, lit(2)))
    return when(value.startswith(json_text.STRING_MARKER), iso_ts).otherwise(epoch_ts)


_READERS = {
    "string": json_text.marked_text,
    "double": json_text.marked_number,
    "timestamp": _read_time,
}
