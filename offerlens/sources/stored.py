"""Versioned job output that cannot be corrupted or duplicated by an interrupted job.

Every write goes to a new version directory (`edition=<number>`) and is committed when Spark writes
its `_SUCCESS` marker. Nothing is overwritten or deleted: readers never see partial writes, and
expiring old versions is left to the storage retention policy. Each table supports only one writer
at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.newest import get_latest_per_key
from offerlens.session import unsorted_writes
from offerlens.sources.folders import list_complete_folders, list_matching_paths

Result = TypeVar("Result")

MAX_PATCHES = 16
MAX_CONCURRENT_WRITES = 6
# Per-task limit. Each open file buffers one compressed row group.
MAX_OPEN_PARQUET_FILES = 32

# Patches store the key columns in their first column's metadata, so readers need not supply them.
_KEYS_PROPERTY = "offerlens.keys"
_VERSION_DIGITS = 9
_VERSION_PATTERN = "edition=" + "[0-9]" * _VERSION_DIGITS


@dataclass(frozen=True)
class VersionedDirectory:
    """The numbered, immutable version directories under one path."""

    spark: SparkSession
    path: str

    def complete(self) -> list[str]:
        """List the committed version directories, oldest first."""
        return list_complete_folders(self.spark, f"{self.path}/{_VERSION_PATTERN}")

    def newest(self) -> str:
        """Return the latest committed directory. Raises FileNotFoundError if there is none."""
        version_dirs = self.complete()
        if not version_dirs:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return version_dirs[-1]

    def add(self, writer: DataFrameWriter) -> str:
        """Write the next version and return its path, skipping numbers used by interrupted jobs."""
        existing_dirs = list_matching_paths(
            self.spark, f"{self.path}/{_VERSION_PATTERN}"
        )
        version = int(existing_dirs[-1][-_VERSION_DIGITS:]) + 1 if existing_dirs else 1
        version_dir = f"{self.path}/edition={version:0{_VERSION_DIGITS}}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version_dir
        )
        return version_dir


class StoredTable:
    """A Parquet table that supports full replacement and, given non-null `keys`, upserts."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.keys = keys
        self.editions = VersionedDirectory(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.editions.complete())

    def read(self) -> DataFrame:
        """Read the latest version with its patches applied (merge-on-read)."""
        version_dir = self.editions.newest()
        base = self.spark.read.parquet(version_dir)
        patch_dirs = self._patches(version_dir).complete()
        if not patch_dirs:
            return base
        keys = (
            list(self.keys)
            or self.spark.read.parquet(patch_dirs[-1])
            .schema[0]
            .metadata[_KEYS_PROPERTY]
        )
        changes = self.spark.read.schema(base.schema).parquet(*patch_dirs)
        unchanged = base.join(changes, keys, "left_anti").select(*base.columns)
        # Later patches have higher numbers, so sorting by file path gives the write order.
        changes = changes.withColumn("_patch", F.col("_metadata.file_path"))
        return unchanged.union(
            get_latest_per_key(changes, keys, ["_patch"]).drop("_patch")
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with `rows`, and read them back from storage."""
        unsorted_context = unsorted_writes(rows.sparkSession, MAX_OPEN_PARQUET_FILES)
        with unsorted_context if partition_by else nullcontext():
            version_dir = self.editions.add(
                rows.write.format("parquet").partitionBy(*partition_by)
            )
        return self.spark.read.schema(rows.schema).parquet(version_dir)

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing any existing rows with the same keys.

        Only these rows are written, as a patch on the latest version. Beyond `MAX_PATCHES`, the
        table is compacted into a new version so reads do not slow down over time. Files are
        sorted by the keys, which lets a filter on the first key skip most Parquet pages.
        """
        if not self.keys:
            raise ValueError(
                f"The table at {self.editions.path} needs keys for an upsert"
            )
        rows = rows.sortWithinPartitions(*self.keys)
        if not self.exists():
            self.replace(rows)
            return
        patches = self._patches(self.editions.newest())
        patch_df = rows.withMetadata(rows.columns[0], {_KEYS_PROPERTY: list(self.keys)})
        patches.add(patch_df.write.format("parquet"))
        if len(patches.complete()) > MAX_PATCHES:
            self.replace(self.read().sortWithinPartitions(*self.keys))

    def _patches(self, version_dir: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{version_dir}-patches")


def write_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent writes as concurrent Spark jobs, so small writes do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `compute` across threads: the first caller runs it while the others block."""
    lock, cached_compute = Lock(), cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result


def save_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Compute each table, write it to `<folder>/<name>`, and return the saved tables by name."""

    def save(name: str) -> DataFrame:
        return StoredTable(spark, f"{folder}/{name}").replace(tables[name]())

    return dict(
        zip(tables, write_concurrently(spark, [partial(save, name) for name in tables]))
    )
