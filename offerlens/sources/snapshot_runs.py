"""Incrementally import snapshot folders and reconstruct their collection runs.

Snapshots have no run ID, but platforms can only be compared directly within a run. Each folder's
records are therefore sessionized by inactivity gap, and within a session the nth observation of
each offer is assigned to the nth run.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.text import matching_condition_names
from offerlens.observations import OFFER_KEY
from offerlens.operators.newest import get_earliest_per_key
from offerlens.operators.series import (
    SeriesAggregate,
    PreviousValue,
    RowNumber,
    RunningSum,
    Series,
)
from offerlens.operators.skew import HeavyKeys, skew_aware_join
from offerlens.session import checkpoint_reliably
from offerlens.sources import snapshots
from offerlens.sources.loads import REPLACES, ROW_ID, IncrementalTable
from offerlens.sources.schemas import INT, LOCAL_TIME, LONG, RECORD_FIELDS, TEXT, schema
from offerlens.sources.stored import StoredTable, write_concurrently
from offerlens.sources.tables import Tables

MAX_RUN_GAP = timedelta(hours=2)

DEDUP_KEY = ("folder", *OFFER_KEY, "observed_at")

_FILE_KEY = ("file_id", "written_at")
_LINEAGE_COLUMNS = ("loaded_at", "file_id", "record_pos")
_SCHEMA = schema(
    folder=TEXT,
    run_id=LONG,
    run_started_at=LOCAL_TIME,
    **RECORD_FIELDS,
    loaded_at=LOCAL_TIME,
    file_id=LONG,
    record_pos=INT,
)


class SnapshotImport:
    """Maintains `observations` in a data directory: one row per `DEDUP_KEY`, from the earliest file.

    Records missing a key column or status are written to `quarantine`. `imported_files` tracks
    every processed file and flags unreadable ones with `was_skipped`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = IncrementalTable(spark, f"{folder}/observations", _SCHEMA)
        if not self.table.exists() and "observations" in Tables(spark, folder):
            raise FileExistsError(f"An import would hide the observations in {folder}")
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", [*_FILE_KEY, "record_pos"]
        )
        self.files = StoredTable(spark, f"{folder}/imported_files", _FILE_KEY)

    def add(self, files: DataFrame) -> None:
        """Import the JSON `files` that are new or modified since the last import.

        Files are marked as processed only at the end, so a failed import is safe to retry.
        """
        files = files.where(snapshots.is_json())
        pending_files = files.select(*_FILE_KEY, "folder", "file_name")
        if self.files.exists():
            pending_files = checkpoint_reliably(
                pending_files.join(self.files.read(), list(_FILE_KEY), "left_anti")
            )
            if pending_files.isEmpty():
                return
            files = skew_aware_join(
                files, pending_files.select(*_FILE_KEY), _FILE_KEY, "left_semi"
            )

        load = snapshots.load_records(files, *_FILE_KEY)
        required_cols = [*DEDUP_KEY, "scrape_status"]
        missing_fields = matching_condition_names(
            {name: F.isnull(name) for name in required_cols}
        )
        invalid_df = load.records.where(F.size(missing_fields) > 0).withColumn(
            "missing_fields", missing_fields
        )
        valid_df = load.records.dropna(subset=required_cols).withColumnRenamed(
            "written_at", "loaded_at"
        )
        writes = [
            partial(self._merge, valid_df),
            partial(self.quarantine.upsert, invalid_df),
        ]
        write_concurrently(files.sparkSession, writes)
        skipped_files = load.skipped_files.select(
            *_FILE_KEY, F.lit(True).alias("was_skipped")
        )
        self.files.upsert(
            pending_files.join(skipped_files, list(_FILE_KEY), "left").fillna(False)
        )

    def read(self) -> DataFrame:
        """Read the imported observations, including `folder` and `run_started_at`."""
        return self.table.read().drop("file_id", "record_pos", ROW_ID)

    def _merge(self, records: DataFrame) -> None:
        """Recompute runs for the affected folders, and write the new or changed rows."""
        existing_df = self.table.read()
        if self.table.exists():
            existing_df = skew_aware_join(
                existing_df,
                records.select("folder").distinct(),
                ["folder"],
                "left_semi",
            )
        columns = ["folder", *RECORD_FIELDS, *_LINEAGE_COLUMNS]
        candidates = records.select(*columns).union(existing_df.select(*columns))
        df = _assign_run_ids(
            checkpoint_reliably(
                get_earliest_per_key(candidates, DEDUP_KEY, _LINEAGE_COLUMNS)
            )
        )
        version = F.struct("run_id", *_LINEAGE_COLUMNS)
        previous_versions = existing_df.select(
            *DEDUP_KEY, F.col(ROW_ID).alias(REPLACES), version.alias("before")
        )
        df = df.join(previous_versions, list(DEDUP_KEY), "left")
        self.table.add(df.where(~version.eqNullSafe(F.col("before"))))


def _assign_run_ids(records: DataFrame) -> DataFrame:
    observed_at = F.col("observed_at")
    skewed_folders = HeavyKeys.of(records, ["folder"])

    def build_series(df: DataFrame, keys: list[str], order_by: list[str]) -> Series:
        # A subgroup can only be skewed if its folder is, so skip skew detection when no folder is.
        return Series.of(
            df, ["folder", *keys], order_by, None if skewed_folders else skewed_folders
        )

    is_new_session = F.coalesce(
        observed_at - F.col("previous_at") > F.lit(MAX_RUN_GAP), F.lit(False)
    )
    sessionized = (
        Series.of(records, ["folder"], ["observed_at", *OFFER_KEY], skewed_folders)
        .with_columns(previous_at=PreviousValue(observed_at))
        .with_columns(session=RunningSum(is_new_session.cast("int")))
        .rows()
    )
    sessionized = build_series(
        sessionized, ["session", *OFFER_KEY], ["observed_at"]
    ).with_columns(run_no=RowNumber())
    runs = build_series(sessionized.rows(), ["session", "run_no"], list(OFFER_KEY))
    sessionized = runs.with_columns(
        run_started_at=SeriesAggregate(F.min, observed_at)
    ).rows()
    return sessionized.withColumn("run_id", F.xxhash64("folder", "run_started_at"))
