"""JSON and CSV exports of observation records, for tools that do not read Parquet.

Each export writes a new version under its path, and reads return the latest complete version.

Text formats can be up to 40 times larger than Parquet, so exports are gzipped by default. Small
exports are left uncompressed so they can be opened directly. Set `COMPRESSION_SETTING` to 'none'
or a codec name to override this for all sizes. Reads need no configuration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from offerlens.session import unsorted_writes
from offerlens.sources.stored import VersionedDirectory

COMPRESSION_SETTING = "spark.offerlens.exportCompression"
# Exports are left uncompressed if Spark's input size estimate is within this limit.
MAX_PLAIN_INPUT_BYTES = 1 << 20

# Gzip files are not splittable, so capping the file size bounds the work per read task.
JSON_ROWS_PER_FILE = 1_000_000
# An open text writer needs little memory beyond its compression buffers.
MAX_OPEN_FILES = 512

# Multiline CSV files are not splittable, so capping the file size bounds the work per read task.
# This row count also fits in a spreadsheet.
CSV_ROWS_PER_FILE = 1_000_000

_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_json(
    records: DataFrame, path: str, partition_by: Mapping[str, Column] | None = None
) -> str:
    """Export records as JSON Lines and return the output directory.

    `partition_by` maps partition column names to expressions. Records keep all their original
    columns, so every file is self-contained. The write involves no shuffle or sort.
    """
    partition_cols = dict(partition_by or {})
    writer = (
        records.withColumns(partition_cols)
        .write.format("json")
        .partitionBy(*partition_cols)
    )
    writer = writer.options(ignoreNullFields=False, **_MICROSECONDS)
    writer = writer.options(
        compression=_compression(records), maxRecordsPerFile=JSON_ROWS_PER_FILE
    )
    with unsorted_writes(records.sparkSession, MAX_OPEN_FILES):
        return VersionedDirectory(records.sparkSession, path).add(writer)


def write_platform_json(
    records: DataFrame, output: str, **extra_partitions: Column
) -> DataFrame:
    """Export `<output>/platform_json`, with any further levels `below`, and return its lines."""
    partition_cols = {"platform_key": F.col("platform"), **extra_partitions}
    version_dir = write_json(records, f"{output}/platform_json", partition_cols)
    return records.sparkSession.read.text(version_dir, recursiveFileLookup=True)


def write_combined_json(lines: DataFrame, output: str) -> None:
    """Copy lines to `<output>/combined_json`, which costs far less than formatting them again."""
    writer = lines.write.format("text")
    writer = writer.options(
        compression=_compression(lines), maxRecordsPerFile=JSON_ROWS_PER_FILE
    )
    VersionedDirectory(lines.sparkSession, f"{output}/combined_json").add(writer)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON export. Any partition columns are appended to the schema."""
    return spark.read.json(
        VersionedDirectory(spark, path).newest(), schema, mode="FAILFAST"
    )


def write_csv(records: DataFrame, path: str) -> str:
    """Export CSV with a header and return the output directory. Arrays are serialized as JSON."""
    csv_df = records.withColumns(
        {name: F.to_json(name) for name in _get_array_columns(records.schema)}
    )
    writer = csv_df.write.format("csv").options(
        emptyValue="",
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
        **_CSV_DIALECT,
        **_MICROSECONDS,
    )
    writer = writer.option("compression", _compression(records))
    return VersionedDirectory(records.sparkSession, path).add(writer)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Empty strings become null; all other values round-trip unchanged."""
    array_cols = _get_array_columns(schema)
    csv_fields = [
        StructField(f.name, StringType()) if f.name in array_cols else f for f in schema
    ]
    # By default, the parser treats NUL as an escape character and drops it.
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", charToEscapeQuoteEscaping='"', **_CSV_DIALECT
    )
    df = reader.csv(VersionedDirectory(spark, path).newest(), StructType(csv_fields))
    return df.withColumns(
        {name: F.from_json(name, schema[name].dataType) for name in array_cols}
    )


def _compression(df: DataFrame) -> str:
    input_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    default_codec = "none" if input_bytes <= MAX_PLAIN_INPUT_BYTES else "gzip"
    return df.sparkSession.conf.get(COMPRESSION_SETTING, default_codec)


def _get_array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]
