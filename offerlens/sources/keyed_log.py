"""An append-only table that deduplicates by key, including replayed and late-arriving rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.functions.calendar import (
    epoch_day,
    collect_distinct_dates,
    is_in_days,
    monday_of,
    number_of,
    week_start_of,
)
from offerlens.operators.newest import one_per_key
from offerlens.operators.sieve import KeyBloomFilter
from offerlens.operators.skew import fits_broadcast
from offerlens.session import cached, unsorted_writes
from offerlens.sources import folders
from offerlens.sources.stored import MAX_OPEN_PARQUET_FILES

FAN_IN = 8

_DAY = "log_day"


@dataclass(frozen=True)
class KeyedLog:
    """A Parquet table with one row per key, partitioned by the week of column `time`.

    Rows with the same key must have the same time, so new rows are only deduplicated against
    stored rows from the same day, regardless of table size. Files are sorted by `clustered_by`
    and then by day, so filters on these columns skip most Parquet pages. Without `clustered_by`,
    large inserts are not worth sorting and are written in arrival order.

    Each insert writes a numbered directory in every affected week partition and commits it with a
    `_SUCCESS` marker. Uncommitted output from an interrupted insert is ignored and rewritten on
    retry. Compaction is tiered: every 8th insert compacts the previous 7, every 64th the previous
    63, and so on. At one insert per minute, a week never has more than 30 active directories.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    time: str
    clustered_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any row has been written."""
        return folders.exists(self.spark, f"{self.path}/week=*")

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read_weeks(lambda week: True).drop(_DAY)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for `days`, without listing or opening files in other week partitions."""
        weeks = set(map(monday_of, days))
        rows = self._read_weeks(lambda week: week in weeks)
        return rows.where(is_in_days(F.col(_DAY), days)).drop(_DAY)

    def read_since(self, day: date, before: date | None = None) -> DataFrame:
        """Read the rows from `day` (inclusive), optionally up to `before` (exclusive)."""
        rows = self._read_weeks(
            lambda week: monday_of(day) <= week <= (before or date.max)
        )
        rows = rows.where(F.col(_DAY) < number_of(before)) if before else rows
        return rows.where(F.col(_DAY) >= number_of(day)).drop(_DAY)

    def inserts_of(self, days: Collection[date]) -> set[str]:
        """Return the active insert directories for the weeks that contain `days`."""
        weeks = set(map(monday_of, days))
        return {
            insert_dir for week in weeks for insert_dir in self._inserts(week).values()
        }

    def read_inserts(self, insert_dirs: Collection[str]) -> DataFrame:
        """Read the given insert directories, as returned by `inserts_of`."""
        return self._read(sorted(insert_dirs)).drop(_DAY)

    def insert_new(
        self,
        rows: DataFrame,
        days: Collection[date] | None = None,
        scope: Column | None = None,
    ) -> None:
        """Insert one row for each key that is not already in the log. This is idempotent.

        To narrow the scan of stored rows, pass the `days` that `rows` can fall on, if known, and
        a `scope` predicate that all of `rows` satisfy. Large inputs are evaluated several times,
        so cache them if they are expensive to compute.
        """
        # Put the time column first so the sort rarely needs to compare the other columns.
        key = list(dict.fromkeys([self.time, *self.keys]))
        is_small = fits_broadcast(rows.select(*key))
        find_new_rows = (
            _find_new_rows_small_batch if is_small else _find_new_rows_large_batch
        )
        if not self.exists():
            self._write(
                find_new_rows(rows.select(*self.schema.names), None, key), {}, is_small
            )
            return
        with cached(rows) if is_small else nullcontext():
            days = collect_distinct_dates(rows, self.time) if days is None else days
            stored = self.read_days(days).where(F.lit(True) if scope is None else scope)
            new_rows = find_new_rows(
                rows.select(*self.schema.names), stored.select(*key), key
            )
            insert_numbers, dirs_to_compact = {}, []
            for week in set(map(monday_of, days)):
                inserts = self._inserts(week)
                insert_numbers[week] = max(inserts, default=0) + 1
                dirs_to_compact += [
                    inserts[n]
                    for n in inserts
                    if n > _last_excluded_insert(insert_numbers[week])
                ]
            self._write(
                new_rows.unionByName(self._read(dirs_to_compact).drop(_DAY)),
                insert_numbers,
                is_small,
            )

    def _write(
        self, rows: DataFrame, insert_numbers: dict[date, int], is_small: bool
    ) -> None:
        attempt_id = uuid.uuid4().hex
        week = week_start_of(self.time)
        number_exprs = (
            F.when(F.unix_date(week) == number_of(day), n)
            for day, n in insert_numbers.items()
        )
        insert_id = F.format_string(
            f"%09d-{attempt_id}", F.coalesce(*number_exprs, F.lit(1))
        )
        rows = rows.withColumns(
            {"week": week, "insert": insert_id, _DAY: epoch_day(self.time)}
        )
        if is_sorted := is_small or bool(self.clustered_by):
            rows = rows.sortWithinPartitions("week", "insert", *self.clustered_by, _DAY)
        unsorted_context = unsorted_writes(rows.sparkSession, MAX_OPEN_PARQUET_FILES)
        with nullcontext() if is_sorted else unsorted_context:
            rows.write.partitionBy("week", "insert").parquet(self.path, mode="append")
        if not insert_numbers:
            folders.mark_complete(
                self.spark, f"{self.path}/week=*/insert={1:09}-{attempt_id}"
            )
        for week_start, number in sorted(insert_numbers.items()):
            insert_dir = (
                f"{self.path}/week={week_start}/insert={number:09}-{attempt_id}"
            )
            folders.mark_complete(self.spark, insert_dir)

    def _inserts(self, week: date) -> dict[int, str]:
        """Return a week's committed directories by insert number, excluding compacted ones."""
        active_inserts: dict[int, str] = {}
        attempt_dirs = folders.list_matching_paths(
            self.spark, f"{self.path}/week={week}/insert=[0-9]*"
        )
        for insert_dir in reversed(attempt_dirs):
            number = int(insert_dir.rpartition("=")[2].partition("-")[0])
            is_uncompacted = not active_inserts or number <= _last_excluded_insert(
                min(active_inserts)
            )
            if is_uncompacted and folders.list_complete_folders(self.spark, insert_dir):
                active_inserts[number] = insert_dir
        return active_inserts

    def _read_weeks(self, week_filter: Callable[[date], bool]) -> DataFrame:
        week_dirs = folders.list_matching_paths(self.spark, f"{self.path}/week=*")
        weeks = filter(
            week_filter,
            (date.fromisoformat(name.rpartition("=")[2]) for name in week_dirs),
        )
        return self._read(
            [
                insert_dir
                for week in weeks
                for insert_dir in self._inserts(week).values()
            ]
        )

    def _read(self, insert_dirs: list[str]) -> DataFrame:
        read_schema = StructType([*self.schema]).add(_DAY, "integer")
        return self.spark.read.schema(read_schema).parquet(*insert_dirs)


def _find_new_rows_small_batch(
    rows: DataFrame, stored: DataFrame | None, key: list[str]
) -> DataFrame:
    """Return one row per key not in `stored`. A broadcast semi join filters before any shuffle."""
    if stored is None:
        return one_per_key(rows, key)
    existing_keys = stored.join(F.broadcast(rows.select(*key)), key, "left_semi")
    return one_per_key(rows, key).join(existing_keys, key, "left_anti")


def _find_new_rows_large_batch(
    rows: DataFrame, stored: DataFrame | None, key: list[str]
) -> DataFrame:
    """Return one row per key not in `stored`. A Bloom filter lets unique keys skip the shuffle."""
    keys = rows.select(*key)
    bloom_filter = KeyBloomFilter.of(
        keys if stored is None else keys.unionByName(stored), at_least=2
    )
    possible_duplicates, unique_rows = bloom_filter.split(rows)
    new_rows = one_per_key(possible_duplicates, key)
    if stored is not None:
        new_rows = new_rows.join(bloom_filter.split(stored)[0], key, "left_anti")
    return unique_rows.unionByName(new_rows)


def _last_excluded_insert(number: int) -> int:
    """Return the number of the last insert that insert `number` does not compact, or 0 if none."""
    span = 1
    while number % (span * FAN_IN) == 0:
        span *= FAN_IN
    return number - span
