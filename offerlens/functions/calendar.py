"""Calendar helpers for local timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def day_of(timestamp_col: str) -> Column:
    """Return the date of the local timestamp in `timestamp_col`."""
    return F.col(timestamp_col).cast("date")


def week_start_of(timestamp_col: str) -> Column:
    """Return the Monday on or before the local timestamp in `timestamp_col`."""
    return F.trunc(day_of(timestamp_col), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two local timestamps."""
    return (end - start).cast("decimal(18,6)")


def monday_of(day: date) -> date:
    """Return the Monday on or before `day`."""
    return day - timedelta(days=day.weekday())


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a local timestamp."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert `instant` to a local timestamp in `time_zone`."""
    utc_time = start_of_day(_EPOCH) + F.unix_micros(instant) * F.lit(
        timedelta(microseconds=1)
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def epoch_day(timestamp_col: str) -> Column:
    """Return days since the Unix epoch. Unlike a local timestamp, this supports data skipping."""
    return F.unix_date(day_of(timestamp_col))


def number_of(day: date) -> int:
    """Return the `epoch_day` value for a Python date."""
    return (day - _EPOCH).days


def is_in_days(epoch_day_col: Column, days: Collection[date]) -> Column:
    """Check whether an `epoch_day` value matches any of `days`."""
    return epoch_day_col.isin(*map(number_of, days)) if days else F.lit(False)


def collect_distinct_dates(df: DataFrame, timestamp_col: str) -> set[date]:
    """Collect the distinct dates in `timestamp_col`. The result is bounded by the date range."""
    return {day for (day,) in df.select(day_of(timestamp_col)).distinct().collect()}
