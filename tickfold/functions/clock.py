"""UTC timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros, unix_micros

from tickfold.functions.columns import ColumnOrName, as_column
from tickfold.functions.numbers import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# How often collectors poll the market service.
POLL_INTERVAL = 5 * MINUTE


def period_no(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the period containing ``timestamp``; period 0 starts at the epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(period_index: ColumnOrName, period_micros: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(as_column(period_index).cast("long") * period_micros)


def floor_time(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return period_start(period_no(timestamp, period_micros), period_micros)


def epoch_day_to_date(epoch_day: ColumnOrName) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(as_column(epoch_day).cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return epoch_day_to_date(period_no(timestamp, DAY))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / SECOND
