"""Arithmetic on ``timestamp_ntz`` that doesn't depend on the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert to a zoned timestamp, which
shifts values that fall into a daylight-saving gap. Direct subtraction avoids this conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)
_SECONDS_DECIMAL_TYPE = "decimal(18,6)"


def timestamp_literal(value: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds(amount: float) -> Column:
    """Return an interval literal of ``amount`` seconds, with microsecond precision."""
    return F.expr(f"INTERVAL '{amount:.6f}' SECOND")


def to_inclusive_end(time: Column) -> Column:
    """Convert an exclusive end timestamp to an inclusive one by subtracting a microsecond."""
    return time - seconds(1 / MICROS_PER_SECOND)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast(_SECONDS_DECIMAL_TYPE).cast("double")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00."""
    return (time - timestamp_literal(_EPOCH)).cast("long")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00."""
    seconds_since_epoch = (time - timestamp_literal(_EPOCH)).cast(_SECONDS_DECIMAL_TYPE)
    return (seconds_since_epoch * MICROS_PER_SECOND).cast("long")


def start_of_day(day: Column) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return day.cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time.cast("date")) + F.make_dt_interval(F.lit(0), F.hour(time))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")
