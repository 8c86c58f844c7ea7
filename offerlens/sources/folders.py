"""Path listing and marker file utilities for any file system that Spark can read."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Empty marker file that Spark creates in the output directory after a successful write.
_SUCCESS_MARKER = "/_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or ()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, including the scheme Spark resolves it to."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def require_path(spark: SparkSession, pattern: str, what: str) -> None:
    """Raise FileNotFoundError if no path matches `pattern`. `what` describes the missing input."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"{what} not found at {pattern}")


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern, sorted by name."""
    if not (statuses := _glob_statuses(spark, pattern)):
        return []
    # Join the paths in the JVM to avoid one Py4J call per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(joined.split("\0"))


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the matching directories that have a `_SUCCESS` marker, sorted by name."""
    return [
        marker.removesuffix(_SUCCESS_MARKER)
        for marker in list_matching_paths(spark, pattern + _SUCCESS_MARKER)
    ]


def mark_complete(spark: SparkSession, pattern: str) -> None:
    """Create a `_SUCCESS` marker in each matching directory."""
    for folder in list_matching_paths(spark, pattern):
        create_marker_file(spark, folder + _SUCCESS_MARKER)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def find_empty_files(files: DataFrame) -> list[str]:
    """List the zero-byte input files of a `binaryFile` DataFrame, which Spark silently skips."""
    if len(files._jdf.inputFiles()) == files.count():
        return []
    resolved_paths = (
        _resolve_hadoop_path(files.sparkSession, unquote(uri))
        for uri in files.inputFiles()
    )
    return [
        path.toString()
        for fs, path in resolved_paths
        if not fs.getFileStatus(path).getLen()
    ]
