"""Deduplication by key.

Spark applies a limit on `row_number` both before and after the shuffle, so each input partition
shuffles at most one row per key, however many rows the key has.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.skew import HeavyKeys
from offerlens.session import get_shuffle_parallelism

ROWS_PER_SORT = 500_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the full row that sorts last by `order_by` for each key."""
    return _get_first_per_key(rows, keys, map(F.desc, order_by))


def get_latest_per_key_large(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Like `get_latest_per_key`, for file scans where one task may read millions of rows.

    Instead of sorting in the scan tasks, this counts the rows and repartitions them by key,
    targeting at most `ROWS_PER_SORT` per task. Heavy keys are first deduplicated across
    round-robin partitions.
    """
    if (n_rows := rows.count()) <= ROWS_PER_SORT:
        return get_latest_per_key(rows, keys, order_by)
    n_tasks = max(
        get_shuffle_parallelism(rows.sparkSession), math.ceil(n_rows / ROWS_PER_SORT)
    )
    if heavy_keys := HeavyKeys.of(rows, keys):
        deduped = get_latest_per_key(
            rows.where(heavy_keys.include(keys)).repartition(n_tasks), keys, order_by
        )
        rows = rows.where(~heavy_keys.include(keys)).unionByName(deduped)
    return get_latest_per_key(rows.repartition(n_tasks, *keys), keys, order_by)


def get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the full row that sorts first by `order_by` for each key."""
    return _get_first_per_key(rows, keys, map(F.asc, order_by))


def one_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one arbitrary row per key. Faster than `dropDuplicates` on wide rows."""
    return get_latest_per_key(rows, keys, [F.lit(True)])


def _get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Iterable[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )
