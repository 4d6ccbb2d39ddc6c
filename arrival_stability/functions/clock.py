"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Return `end - start` in seconds, truncating each timestamp to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def minutes_between(end: Column | str, start: Column | str) -> Column:
    """Return `seconds_between` in fractional minutes."""
    return seconds_between(end, start) / 60


def exact_minutes_between(end: Column | str, start: Column | str) -> Column:
    """Return `end - start` in minutes, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_MINUTE


def add_minutes(timestamp: Column | str, minutes: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + minutes * MICROS_PER_MINUTE)


def minutes_to_seconds(minutes_col: str) -> Column:
    """Convert a `minutes_between` column to integer seconds, avoiding rounding error in sums and comparisons."""
    return F.rint(F.col(minutes_col) * 60).cast("long")


def mean_minutes(minutes_col: str) -> Column:
    """Average a `minutes_between` column. Summing integer seconds makes the result independent of row order."""
    return F.try_divide(
        F.sum(minutes_to_seconds(minutes_col)), F.count(minutes_col) * 60
    )


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Return the UTC wall-clock time as a TIMESTAMP_NTZ, for formatting or extracting the hour."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def timestamp_or_now(timestamp: datetime | None) -> Column:
    return F.current_timestamp() if timestamp is None else F.lit(timestamp)
