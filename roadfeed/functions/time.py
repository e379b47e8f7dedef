"""Epoch-millisecond bucketing, exact in integer arithmetic and time-zone free."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_to(ms: Column, width: int) -> Column:
    """Round an integer down to a multiple of ``width`` (floor, also below 0)."""
    return ms - F.pmod(ms, F.lit(width))


def hour_start(ms: Column) -> Column:
    """The UTC hour that holds an epoch-millisecond instant, as a timestamp."""
    return F.timestamp_millis(floor_to(ms, MS_PER_HOUR))


def utc_day(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    days = (floor_to(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def minute_start(ts: Column) -> Column:
    """A timestamp rounded down to its whole UTC minute."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), 60_000_000))


def hour_of(ts: Column) -> Column:
    """A timestamp rounded down to its whole UTC hour, whatever the session time zone."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), 3_600_000_000))
