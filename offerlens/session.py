"""Spark session configuration and helpers for caching and checkpointing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("offerlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unsorted_writes(spark: SparkSession, max_open_files: int) -> Iterator[None]:
    """Temporarily enable concurrent output file writers so partitioned writes skip the sort.

    Spark otherwise sorts each task's rows by the partition columns, at roughly 20 times their
    Parquet size. A task that reaches `max_open_files` falls back to sorting its remaining rows.
    A lock serialises threads because the setting must not change during a write.
    """
    with _OPEN_FILES_LOCK, session_settings(
        spark, {_OPEN_FILES_SETTING: str(max_open_files)}
    ):
        yield


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="offerlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output location."""
    return f"{get_checkpoint_dir(spark)}/offerlens/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block. Lost partitions are recomputed from lineage."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back, truncating lineage for iterative self-joins.

    `checkpoint_reliably` keeps Spark's size estimate. Each join multiplies that estimate, and
    within twenty iterations it grows so large that query planning stalls. Reading from Parquet
    resets the estimate to the actual file size.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)
