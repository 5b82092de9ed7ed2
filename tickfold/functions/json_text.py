"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, tolerates some syntax
errors, and does not report whether a value was quoted. These helpers work around that by wrapping
the text in an envelope and prefixing strings with a marker before Spark parses it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from tickfold.functions.columns import ColumnOrName, as_column, evaluate_once

# A Unicode noncharacter, reserved for application-internal use.
STRING_MARKER = "\ufdd0"

_VALUE_FIELD = "tickfold:value"
_END_FIELD = "tickfold:end"
_CORRUPT_RECORD_FIELD = "tickfold:damage"
_STRING_BODY_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+)'
_NON_FINITE_PATTERN = "(?:NaN|-?Infinity)"

# Capture groups: year, month, day, hour, minute, second, fraction, zone.
_ISO_TIME_PATTERN = (
    r"\A([+-]\d{4,6}(?=-)|\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_FULL_ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_with_envelope(
    text: ColumnOrName, value_type: str, allow_nan: bool = True
) -> Column:
    """Parse ``text`` in an envelope that is valid only if it wraps exactly one JSON value."""
    return from_json(
        concat(
            lit(f'{{"{_VALUE_FIELD}":['), text, lit(f',null],"{_END_FIELD}":true}}')
        ),
        f"`{_VALUE_FIELD}` array<{value_type}>, `{_END_FIELD}` boolean, `{_CORRUPT_RECORD_FIELD}` string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
        },
    )


def framed_value(frame: Column) -> Column:
    """Return the value in a parsed envelope, or null if the envelope is invalid."""
    return when(_is_valid_envelope(frame), get(frame[_VALUE_FIELD], 0))


def _is_valid_envelope(frame: Column) -> Column:
    return (
        frame[_END_FIELD]
        & frame[_CORRUPT_RECORD_FIELD].isNull()
        & (size(frame[_VALUE_FIELD]) == 2)
    )


def parse_json_strict(text: ColumnOrName, value_type: str) -> Column:
    """Parse exactly one JSON value of ``value_type``, returning null for any other input."""
    return evaluate_once(parse_with_envelope(text, value_type), framed_value)


def is_json(text: ColumnOrName) -> Column:
    """Return true if ``text`` is exactly one JSON value of any type, otherwise false or null."""
    return evaluate_once(parse_with_envelope(text, "string"), _is_valid_envelope)


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string, including field names, with ``STRING_MARKER``.

    Values in marked JSON can be parsed as plain strings without losing their JSON type.
    """
    # The closing quote is optional to avoid rescanning a truncated string at every escape.
    return regexp_replace(text, f'"{_STRING_BODY_PATTERN}("?)', f'"{STRING_MARKER}$1$2')


def field_types(text: ColumnOrName) -> Column:
    """Return the marked ``names`` and JSON ``types`` of an object's fields.

    Field order and duplicates are preserved. Both arrays are null unless the text is one complete
    JSON object.
    """
    return evaluate_once(
        parse_json_strict(mark_strings(text), "map<string,string>"),
        lambda fields: struct(
            map_keys(fields).alias("names"),
            transform(map_values(fields), marked_type).alias("types"),
        ),
    )


def marked_type(value: Column) -> Column:
    """Return the type of a marked JSON value: string, number, boolean, null, array or object."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def marked_text(value: Column) -> Column:
    """Strip markers from a value, returning the content for strings and JSON text otherwise."""
    unmarked = regexp_replace(value, f'"{STRING_MARKER}{_STRING_BODY_PATTERN}"', '"$1"')
    return when(value.startswith(STRING_MARKER), substr(value, lit(2))).otherwise(
        unmarked
    )


def marked_number(value: Column) -> Column:
    """Cast a marked JSON value to double, returning null if it is not numeric.

    Spark adds quotes to unquoted NaN and infinities. Stripping them is safe because actual strings
    start with the marker.
    """
    return btrim(value, lit('"')).try_cast("double")


def array_objects(text: ColumnOrName) -> Column:
    """Split a JSON array into the JSON text of its objects, with null for other elements.

    Returns null unless the text is one complete array. Spark unquotes string elements and quotes
    bare NaN, so strings that could be mistaken for an object or NaN are temporarily marked.
    """
    ambiguous_pattern = (
        f'"(?=[{{{STRING_MARKER}]|(?i:\\\\u(?:007b|fdd0))|{_NON_FINITE_PATTERN}")'
    )
    elements = parse_json_strict(
        regexp_replace(text, ambiguous_pattern, f'"{STRING_MARKER}'), "array<string>"
    )

    def restore_object(element: Column) -> Column:
        unquoted = regexp_replace(element, f'"({_NON_FINITE_PATTERN})"', "$1")
        unmarked = replace(unquoted, lit(f'"{STRING_MARKER}'), lit('"'))
        return when(element.startswith("{"), unmarked)

    return transform(elements, restore_object)


def get_string_field(text: ColumnOrName, name: str) -> Column:
    """Return a top-level field of a JSON object, or null if it is not a string."""
    return evaluate_once(
        from_json(text, f"`{name}` variant")[name],
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )


def parse_full_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with seconds and a time zone; return null for other input."""
    text = as_column(text)
    return when(text.rlike(_FULL_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 calendar date or timestamp, defaulting to UTC if it has no time zone."""

    def format_timestamp(parts: Column) -> Column:
        defaults = enumerate(("0", "0", "0", "0", "Z"), start=1)
        time_parts = (
            when(parts[i] == "", default).otherwise(parts[i]) for i, default in defaults
        )
        return format_string("%sT%s:%s:%s.%s%s", parts[0], *time_parts)

    delimited = regexp_replace(text, _ISO_TIME_PATTERN, "$1-$2-$3 $4 $5 $6 $7 $8")
    normalized = evaluate_once(split(delimited, " "), format_timestamp)
    return when(
        as_column(text).rlike(_ISO_TIME_PATTERN), normalized.try_cast("timestamp")
    )


def to_json_exact(record: Column, numeric_fields: list[str]) -> Column:
    """Serialize a flat struct with explicit nulls, microsecond timestamps and unquoted NaN."""
    text = to_json(
        record,
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timeZone": "UTC",
        },
    )
    field_pattern = "|".join(numeric_fields)
    return regexp_replace(
        text, f'"({field_pattern})":"({_NON_FINITE_PATTERN})"', '"$1":$2'
    )
