"""Format decimal values as display strings. Null inputs return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed_point(value: Column | str, digits: int) -> Column:
    """Format `value` with exactly `digits` decimal places and no thousands separators."""
    return F.round(value, digits).cast(f"decimal(30,{digits})").cast("string")


def format_pesos(amount: Column | str) -> Column:
    """Format an amount in whole pesos, e.g. '$12'."""
    return F.concat(F.lit("$"), format_fixed_point(amount, 0))


def format_minutes(minutes: Column | str) -> Column:
    """Format a duration in whole minutes, e.g. '12 min'."""
    return F.concat(format_fixed_point(minutes, 0), F.lit(" min"))


def format_percent(percent: Column | str, digits: int = 1) -> Column:
    """Format a percentage, e.g. '12.3%'."""
    return F.concat(format_fixed_point(percent, digits), F.lit("%"))
