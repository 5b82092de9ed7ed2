"""Small helpers for composing column expressions."""

import json
import operator
import string
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform, translate

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant_array(values: list, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once regardless of reuse."""
    return transform(array(expr), func)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*names: str) -> Column:
    """Return true where all named columns are non-null. NaN counts as non-null."""
    return all_of(col(name).isNotNull() for name in names)
