"""Exact quantiles computed without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.series import (
    SeriesAggregate,
    RunningSum,
    Series,
    SeriesFunction,
)
from offerlens.session import checkpoint_reliably


def add_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **extra_columns: SeriesFunction,
) -> DataFrame:
    """Prepare a histogram (one row per value, with its `count`) for `quartile`.

    Adds `n_through` (the group's cumulative count, including the current row), `n_values` (the
    group's total count) and any `extra_columns`.
    """
    count = F.col("count")
    return (
        Series.of(checkpoint_reliably(histogram), keys, order_by)
        .with_columns(
            n_through=RunningSum(count),
            n_values=SeriesAggregate(F.sum, count),
            **extra_columns,
        )
        .rows()
    )


def quartile(value_col: str, q: int) -> Column:
    """Aggregate the output of `add_cumulative_counts` into the quantile `q / 4`.

    This is the value at zero-based index `(n - 1) * q / 4` of the sorted values, with linear
    interpolation. For a decimal column the result is an exact decimal.
    """
    scaled_index = (F.col("n_values") - 1) * q
    index = F.shiftright(scaled_index, 2)
    lower = F.min(F.when(F.col("n_through") > index, F.col(value_col)))
    upper = F.min(F.when(F.col("n_through") > index + 1, F.col(value_col)))
    fraction = (F.max(scaled_index % 4) / 4).cast("decimal(2,2)")
    return lower + (F.coalesce(upper, lower) - lower) * fraction
