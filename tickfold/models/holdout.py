"""Helpers for splitting bars by time into training and holdout sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tickfold.functions.clock import DAY
from tickfold.operators.quotes import priced_rows

HOLDOUT_PERIOD = 2 * DAY


def latest_quote_time(history: DataFrame) -> int:
    """Return the latest valid quote's timestamp in epoch microseconds, or 0 if there is none."""
    return priced_rows(history).agg(unix_micros(F.max("dates"))).first()[0] or 0


def label_known_by(cutoff: int, width: int) -> Column:
    """Return a predicate for bars whose next bar, which supplies the label, ends by ``cutoff``."""
    return (col("bar") + 2) * width <= cutoff


def starts_from(cutoff: int, width: int) -> Column:
    """Return a predicate for bars that start at or after ``cutoff``."""
    return col("bar") * width >= cutoff
