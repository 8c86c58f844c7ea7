"""Read snapshot files: the JSON arrays of records that collection runs write to output folders.

A run writes one file per platform and then, unless it is interrupted, one combined file. The
functions here take files as a DataFrame with `folder`, `file_name` and `body` columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.calendar import to_local_time
from offerlens.functions.json_text import parse_object_array, cast_json_field
from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably, materialise_to_parquet
from offerlens.sources.folders import list_matching_paths, require_path
from offerlens.sources.schemas import RECORD_FIELDS

logger = logging.getLogger(__name__)

# Maps each record column to its JSON key.
_JSON_KEYS = {name: name for name in RECORD_FIELDS} | {"observed_at": "timestamp"}


def is_json() -> Column:
    """Return a predicate that matches JSON files, which are candidate snapshots."""
    return F.col("file_name").endswith(".json")


def is_combined() -> Column:
    """Return a predicate that matches combined snapshots, which cover all platforms in a run."""
    return is_json() & F.col("file_name").startswith("combined_")


def read_snapshot_folders(
    spark: SparkSession, *folders: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read the JSON files directly under `folders` (paths or glob patterns), one row per file.

    `written_at` is the file's modification time, as local time in `time_zone`.
    """
    patterns = [f"{folder}/*.json" for folder in folders]
    for pattern in patterns:
        require_path(spark, pattern, "Snapshot files")
    files = spark.read.format("binaryFile").load(patterns)
    # Spark skips empty files, but an empty combined file must still supersede older ones.
    # Otherwise, stale data would be treated as current.
    all_paths = [
        (path,) for pattern in patterns for path in list_matching_paths(spark, pattern)
    ]
    empty_files = spark.createDataFrame(all_paths, "path string").subtract(
        files.select("path")
    )
    files = files.unionByName(empty_files, allowMissingColumns=True)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"^(.*)/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        to_local_time(F.col("modificationTime"), time_zone).alias("written_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def select_current_files(files: DataFrame) -> DataFrame:
    """Select each folder's latest combined file by name, falling back to all its JSON files.

    File names contain the run timestamp. Selection uses names only, so only the selected files
    need to be parsed.
    """
    latest_combined = (
        files.where(is_combined())
        .groupBy("folder")
        .agg(F.max("file_name").alias("newest"))
    )
    candidates = skew_aware_join(
        files.where(is_json()), checkpoint_reliably(latest_combined), ["folder"], "left"
    )
    return candidates.where(
        F.col("file_name") == F.coalesce("newest", "file_name")
    ).drop("newest")


def parse_snapshot_files(files: DataFrame, *file_cols: str) -> DataFrame:
    """Explode files into one row per record, with `record_pos` and the source file's `file_cols`.

    A file that is not a JSON array of objects yields a single row with a null `record_pos`.
    If requested, `body` is set on those rows only; copying it to every record would be quadratic.
    """
    objects, raw = F.col("objects"), F.col("raw")
    parsed = files.withColumn(
        "objects", parse_object_array(F.col("body"), _JSON_KEYS.values())
    )
    parsed = parsed.withColumn("body", F.when(objects.isNull(), F.col("body")))
    exploded = F.posexplode(F.coalesce(objects, F.array(F.lit(None)))).alias(
        "index", "raw"
    )
    return parsed.select(*file_cols, exploded).select(
        *file_cols,
        F.when(raw.isNotNull(), F.col("index") + 1).alias("record_pos"),
        *(
            cast_json_field(raw[_JSON_KEYS[name]], data_type).alias(name)
            for name, data_type in RECORD_FIELDS.items()
        ),
    )


@dataclass(frozen=True)
class SnapshotLoad:
    """The result of a load: parsed records, and the `folder` and `file_name` of skipped files."""

    records: DataFrame
    n_records: int
    skipped_files: DataFrame

    def required(self) -> SnapshotLoad:
        """Return this load, or raise ValueError if it has no records."""
        if not self.n_records:
            raise ValueError("No snapshot records were found; run a collection first")
        return self


def load_records(
    files: DataFrame, *file_cols: str, fields: Iterable[str] = RECORD_FIELDS
) -> SnapshotLoad:
    """Parse `files` once, and log a warning with the name of each unreadable file skipped.

    Records contain the given `fields` and the source file's `folder`, `file_name` and `file_cols`.
    """
    lineage_cols = ["folder", "file_name", *file_cols]
    df = materialise_to_parquet(
        parse_snapshot_files(files, *lineage_cols).select(
            *lineage_cols, "record_pos", *fields
        )
    )
    is_skipped = F.isnull("record_pos")
    n_records, n_skipped = df.agg(F.count("record_pos"), F.count_if(is_skipped)).first()
    if n_skipped:
        logger.warning("Skipped %d unreadable snapshot files", n_skipped)
        for file in (
            df.where(is_skipped).select("folder", "file_name").toLocalIterator(True)
        ):
            logger.warning("Skipped %s/%s", *file)
    return SnapshotLoad(
        df.where(~is_skipped), n_records, df.where(is_skipped).select(*lineage_cols)
    )


def load_latest_records(
    files: DataFrame, *file_cols: str, fields: Iterable[str] = RECORD_FIELDS
) -> DataFrame:
    """Load the records from each folder's current files. Raises ValueError if there are none."""
    return (
        load_records(select_current_files(files), *file_cols, fields=fields)
        .required()
        .records
    )


def audit_snapshot_load(files: DataFrame) -> DataFrame:
    """Count, per folder, the files a load would select, the unreadable ones and the records."""
    combined_name = F.when(is_combined(), F.col("file_name"))
    folder_stats = files.groupBy("folder").agg(
        F.count("*").alias("n_files"), F.max(combined_name).alias("combined_file")
    )
    record_count = F.array_size(parse_object_array(F.col("body"), _JSON_KEYS.values()))
    load_stats = (
        select_current_files(files)
        .groupBy("folder", record_count.alias("size"))
        .count()
        .groupBy("folder")
        .agg(
            F.sum("count").alias("n_chosen"),
            F.sum(F.when(F.isnull("size"), F.col("count"))).alias("n_unreadable"),
            F.sum(F.col("size") * F.col("count")).alias("n_records"),
        )
    )
    count_cols = ["n_chosen", "n_unreadable", "n_records"]
    return (
        folder_stats.join(load_stats, "folder", "left")
        .fillna(0, count_cols)
        .select("folder", "n_files", *count_cols, "combined_file")
        .withColumn("can_report", F.col("n_records") > 0)
    )
