"""Ingest JSON configuration files and snapshot folders into a data directory.

JSON arrays are not splittable and do not support pruning, so they are converted to Parquet once
and all downstream jobs read the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from offerlens.operators.skew import skew_aware_join
from offerlens.sources import config_files, snapshots
from offerlens.sources.folders import require_path
from offerlens.sources.loads import REPLACES, ROW_ID
from offerlens.sources.schemas import TABLE_SCHEMAS
from offerlens.sources.snapshot_runs import SnapshotImport
from offerlens.sources.tables import Tables

LABEL_TABLES = ("platforms", "zone_types", "listed_cities")


def import_addresses(tables: Tables, *paths: str) -> None:
    """Create `addresses` from address lists."""
    addresses = config_files.read_address_lists(tables.spark, *paths)
    tables.create("addresses", addresses.withColumnRenamed("file_pos", "pos"))


def import_products(tables: Tables, path: str) -> None:
    """Create `products` from a product catalog."""
    products = config_files.read_product_catalog(tables.spark, path)
    tables.create("products", products.withColumnRenamed("file_pos", "pos"))


def import_labels(tables: Tables, name: str, path: str) -> None:
    """Create one of the `LABEL_TABLES` from a JSON array of its rows."""
    require_path(tables.spark, path, f"The file for '{name}'")
    reader = tables.spark.read.options(multiLine=True, mode="FAILFAST")
    tables.create(name, reader.json(path, TABLE_SCHEMAS[name]))


def import_snapshots(tables: Tables, *folders: str) -> None:
    """Load new or modified files into `snapshot_files`, and their records into `observations`.

    The import is idempotent, so it is safe to rerun as files arrive or after a failure.
    """
    importer = SnapshotImport(tables.spark, tables.folder)
    files_table = tables.loaded("snapshot_files")
    if "snapshot_files" in tables and not files_table.exists():
        raise FileExistsError(
            f"An import would hide the snapshot files in {tables.folder}"
        )
    time_zone = tables.market.time_zone
    files = snapshots.read_snapshot_folders(tables.spark, *folders, time_zone=time_zone)
    existing_files = files_table.read().select(
        "file_id", F.col("written_at").alias("before"), F.col(ROW_ID).alias(REPLACES)
    )
    is_new_or_modified = F.isnull(REPLACES) | ~F.col("written_at").eqNullSafe(
        F.col("before")
    )
    files_table.add(
        skew_aware_join(files, existing_files, ["file_id"], "left").where(
            is_new_or_modified
        )
    )
    importer.add(tables["snapshot_files"])
    if importer.read().isEmpty():
        raise ValueError("No snapshot has a record with an identity and a status")
