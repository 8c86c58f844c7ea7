"""Skew-aware window functions over ordered series that may be too long for one task.

A standard window sends each series to a single task. Here, only series measured to be short are
processed that way. Long series are range-partitioned into evenly sized slices; the window runs
on each slice, and one summary row per slice propagates values across slice boundaries. The
result is identical to that of the standard window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerlens.operators.skew import HeavyKeys
from offerlens.session import checkpoint_reliably

_SLICE = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class SeriesFunction(ABC):
    """A window function that can be computed by combining per-slice results."""

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Evaluate the function over one slice, or over an entire short series."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary value needed by other slices."""

    @abstractmethod
    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the slice summaries of its series."""

    def combine(self, partial: Column, carry: Column) -> Column:
        """Combine the per-slice result and the carry-over value into the final result."""
        return F.coalesce(partial, carry)


class RunningSum(SeriesFunction):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(_FIRST, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(_FIRST, -1))

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + F.coalesce(carry, F.lit(0))


class RowNumber(RunningSum):
    """The 1-based row number within the series."""

    def __init__(self) -> None:
        super().__init__(F.lit(1))


class PreviousValue(SeriesFunction):
    """The last non-null value before the current row."""

    def within(self, window: WindowSpec) -> Column:
        return self.across(self.value, window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(_FIRST, -1)
        )


class NextValue(SeriesFunction):
    """The next row's value, which must not be null."""

    def within(self, window: WindowSpec) -> Column:
        return self.across(self.value, window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)


class SeriesAggregate(SeriesFunction):
    """`F.sum`, `F.min` or `F.max` of a value over the whole series."""

    def __init__(self, aggregate: Callable[[Column], Column], value: Column):
        super().__init__(value)
        self.aggregate = aggregate

    def within(self, window: WindowSpec) -> Column:
        return self.across(self.value, window)

    def summary(self, sort_key: Column) -> Column:
        return self.aggregate(self.value)

    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        return self.aggregate(summary).over(summary_window.rowsBetween(_FIRST, _LAST))

    def combine(self, partial: Column, carry: Column) -> Column:
        return carry


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted ascending by `order`, which must be unique per key."""

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    sliced: DataFrame | None = None
    n_slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        heavy_keys: HeavyKeys | None = None,
    ) -> Series:
        """Build a `Series` from `df`, detecting heavy keys and slicing their series.

        Pass `heavy_keys` if they are cheaper to detect upstream of `df`.
        """
        heavy_keys = HeavyKeys.of(df, keys) if heavy_keys is None else heavy_keys
        return cls(keys, order_by, df)._with_slices(df, heavy_keys)

    @classmethod
    def of_distinct(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Series:
        """Like `of`, but drops exact duplicate rows.

        Sorting a short series makes duplicates adjacent, so dropping them needs no extra shuffle.
        """
        window = Window.partitionBy(*keys).orderBy(*order_by)
        is_first = F.rank().over(window) == F.row_number().over(window)
        deduped = (
            df.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")
        )
        return cls(keys, order_by, deduped)._with_slices(
            df.distinct(), HeavyKeys.of(df, keys)
        )

    def with_columns(self, **functions: SeriesFunction) -> Series:
        """Add a new column for each function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        short = self.short.withColumns(
            {name: f.within(window) for name, f in functions.items()}
        )
        sliced = (
            None if self.sliced is None else self._over_slices(self.sliced, functions)
        )
        return replace(self, short=short, sliced=sliced)

    def where(self, condition: Column) -> Series:
        """Filter rows. Functions added later see only matching rows and need no extra shuffle."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, short=self.short.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.short
        return self.short.unionByName(self.sliced.drop(_SLICE))

    def _with_slices(self, df: DataFrame, heavy_keys: HeavyKeys) -> Series:
        """Remove `heavy_keys` from `short` and range-partition their rows in `df` into slices."""
        if not heavy_keys:
            return self
        is_heavy = heavy_keys.include(self.keys)
        n_slices = sum(heavy_keys.pieces.values())
        # Range boundaries are sampled; checkpoint so all downstream reads see the same slices.
        sliced = checkpoint_reliably(
            df.where(is_heavy)
            .repartitionByRange(n_slices, *self.keys, *self.order)
            .withColumn(
                _SLICE, F.struct(*self.keys, F.spark_partition_id().alias(_SLICE))
            )
        )
        return replace(
            self, short=self.short.where(~is_heavy), sliced=sliced, n_slices=n_slices
        )

    def _over_slices(
        self, sliced: DataFrame, functions: Mapping[str, SeriesFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(
            *(F.col(_SLICE)[key] for key in self.keys)
        ).orderBy(_SLICE)
        slice_window = Window.partitionBy(_SLICE).orderBy(*self.order)
        summaries, carry_exprs, columns = [], {}, {}
        for name, function in functions.items():
            carry_col = f"_carried_{name}"
            summaries.append(function.summary(sort_key).alias(carry_col))
            carry_exprs[carry_col] = function.across(F.col(carry_col), summary_window)
            columns[name] = function.combine(
                function.within(slice_window), F.col(carry_col)
            )

        # Safe to broadcast: one row per slice, and HeavyKeys caps the key and slice counts.
        carry_df = F.broadcast(
            sliced.groupBy(_SLICE).agg(*summaries).withColumns(carry_exprs)
        )
        # An explicit partition count stops adaptive execution from coalescing the slices.
        repartitioned = sliced.repartition(self.n_slices, _SLICE)
        return (
            repartitioned.join(carry_df, _SLICE).withColumns(columns).drop(*carry_exprs)
        )


def collapse_to_intervals(series: Series, value_col: str) -> DataFrame:
    """Collapse consecutive rows with the same non-null `value_col` into intervals per series.

    The first order column is used as the timestamp. The result has the keys, `value_col`,
    `stretch_no`, `previous_value`, `first_at`, `last_at`, `next_at` (the start of the next
    interval) and `n_rows`.
    """
    timestamp = F.col(series.order[0])
    interval_starts = (
        series.with_columns(
            row_no=RowNumber(),
            previous_value=PreviousValue(F.col(value_col)),
            previous_at=PreviousValue(timestamp),
            series_rows=SeriesAggregate(F.sum, F.lit(1)),
            series_end=SeriesAggregate(F.max, timestamp),
        )
        .where(~F.col(value_col).eqNullSafe(F.col("previous_value")))
        .with_columns(
            stretch_no=RowNumber(),
            following=NextValue(
                F.struct(timestamp.alias("at"), "previous_at", "row_no")
            ),
        )
    )
    end_row = F.coalesce("following.row_no", F.col("series_rows") + 1)
    return interval_starts.rows().select(
        *series.keys,
        value_col,
        "stretch_no",
        "previous_value",
        timestamp.alias("first_at"),
        F.coalesce("following.previous_at", "series_end").alias("last_at"),
        F.col("following.at").alias("next_at"),
        (end_row - F.col("row_no")).alias("n_rows"),
    )
