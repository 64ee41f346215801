"""Arithmetic on wall-clock times (`timestamp_ntz`), independent of the session time zone.

Casting these values to `timestamp`, as `unix_timestamp` and `date_trunc` do, would add or lose an
hour around daylight saving time (DST) transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact signed number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed duration from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to `timestamp_ntz`; the inverse of `epoch_micros`."""
    return F.expr(_EPOCH) + micros * F.expr(_MICROSECOND)


def to_instant(timestamp: Column) -> Column:
    """Interpret a `timestamp_ntz` as UTC, since watermarks require the `timestamp` type."""
    return F.timestamp_micros(epoch_micros(timestamp))


def to_timestamp_ntz(instant: Column) -> Column:
    """Convert an instant to `timestamp_ntz` in UTC; the inverse of `to_instant`."""
    return from_epoch_micros(F.unix_micros(instant))
