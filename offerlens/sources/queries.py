"""Load and export jobs that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.calendar import day_of, start_of_day
from offerlens.session import new_scratch_path
from offerlens.sources import exports, snapshots
from offerlens.sources.loads import LOAD_FROM
from offerlens.sources.snapshot_runs import SnapshotImport
from offerlens.sources.tables import Tables


def load_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from each folder's latest combined file, falling back to all platform files."""
    return snapshots.load_latest_records(Tables(spark, data_dir)["snapshot_files"])


def snapshot_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per folder, which files would be loaded and whether a report can be built."""
    return snapshots.audit_snapshot_load(Tables(spark, data_dir)["snapshot_files"])


def import_snapshot_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_from: date = LOAD_FROM,
) -> DataFrame:
    """Import snapshot files as observations and reconstruct their collection runs.

    `output` is the target data directory. If it is new, files written before `load_from` are
    imported first as the initial load.
    """
    files = Tables(spark, data_dir)["snapshot_files"]
    importer = SnapshotImport(spark, output or new_scratch_path(spark, "snapshot-runs"))
    if not importer.table.exists():
        importer.add(files.where(F.col("written_at") < start_of_day(load_from)))
    importer.add(files)
    return importer.read()


def export_platform_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export observations as JSON by platform and load date, then write and return a combined copy."""
    output = output or new_scratch_path(spark, "json-export")
    observations = Tables(spark, data_dir)["observations"]
    lines = exports.write_platform_json(
        observations, output, load_date=day_of("loaded_at")
    )
    exports.write_combined_json(lines, output)
    return exports.read_json(spark, f"{output}/combined_json", observations.schema)


def export_combined_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export observations as CSV for spreadsheet users, and read them back."""
    path = f"{output or new_scratch_path(spark, 'csv-export')}/combined_csv"
    observations = Tables(spark, data_dir)["observations"]
    exports.write_csv(observations, path)
    return exports.read_csv(spark, path, observations.schema)
