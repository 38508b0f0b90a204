"""Exact arithmetic on `timestamp_ntz` values.

Spark's `unix_micros`, `timestampdiff` and `date_trunc` first convert to the session time zone, which distorts
results around daylight saving transitions. These helpers are independent of the time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
EPOCH = "1970-01-01 00:00:00"


def timestamp_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in microseconds. The result is negative if `end` is earlier."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + F.lit(MICROSECOND) * micros


def epoch_hours(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def from_epoch_hours(hours: Column) -> Column:
    """Convert an `epoch_hours` value to the timestamp at the start of that hour."""
    return timestamp_literal(EPOCH) + F.lit(timedelta(hours=1)) * hours
