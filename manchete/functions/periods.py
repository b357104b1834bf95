"""Arithmetic on fixed-length UTC periods aligned to the Unix epoch."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the period containing the timestamp."""
    return floor_divide(F.unix_micros(timestamp), to_micros(duration))


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return F.timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def shift_timestamp(timestamp: Column, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would be affected by local daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(delta))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))
