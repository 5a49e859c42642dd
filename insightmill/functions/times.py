"""Arithmetic on UTC timestamps (TIMESTAMP_NTZ), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(timestamp_col: str) -> Column:
    """Convert `timestamp_col` to microseconds since the Unix epoch."""
    return F.expr(
        f"CAST(CAST({timestamp_col} - {_EPOCH} AS DECIMAL(18, 6)) * {SECOND} AS BIGINT)"
    )


def from_epoch_micros(micros: str) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return F.expr(f"{_EPOCH} + {micros} * INTERVAL 1 MICROSECOND")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    return F.trunc(F.to_date(date_col), "week")


def utc_now() -> Column:
    """Return the query start time as a UTC timestamp."""
    return from_epoch_micros("unix_micros(current_timestamp())")
