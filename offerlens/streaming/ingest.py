"""Exactly-once ingestion of incoming files and records into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlens.observations import RECORD_KEY
from offerlens.sources import snapshots
from offerlens.sources.keyed_log import KeyedLog
from offerlens.sources.schemas import RECORD_FIELDS
from offerlens.streaming.job import MicroBatchJob, StreamJob, is_late


class SnapshotIngest(StreamJob):
    """Parses per-platform snapshot files into typed records and quarantines malformed files.

    Combined files duplicate the platform files and are skipped. Records and quarantined files are
    two partitions of one file sink, so each file is parsed once and both commit atomically.
    """

    def __init__(self, files: DataFrame, folder: str):
        platform_files = files.where(snapshots.is_json() & ~snapshots.is_combined())
        parsed = snapshots.parse_snapshot_files(
            platform_files, "file_id", "folder", "file_name", "body"
        )
        outcome = F.when(F.isnull("record_pos"), "quarantined").otherwise("landed")
        super().__init__(parsed.withColumn("outcome", outcome), folder)

    def writer(self) -> DataStreamWriter:
        sink = self.stream.writeStream.format("parquet").partitionBy("outcome")
        return sink.option("path", f"{self.folder}/files")

    def result(self) -> DataFrame:
        return self._stored("landed").select("file_id", "record_pos", *RECORD_FIELDS)

    def quarantine(self) -> DataFrame:
        """The files that were not a JSON array of objects, whole."""
        return self._stored("quarantined").select(
            "file_id", "folder", "file_name", "body"
        )

    def _stored(self, outcome: str) -> DataFrame:
        df = self.spark.read.schema(self.stream.schema).parquet(f"{self.folder}/files")
        return df.where(F.col("outcome") == outcome)


class ObservationDeduplicator(MicroBatchJob):
    """Deduplicates observations, however far apart duplicates arrive, and flags late records."""

    def __init__(self, observations: DataFrame, folder: str):
        super().__init__(observations.withColumn("is_late", is_late()), folder)
        self.log = KeyedLog(
            self.spark,
            f"{folder}/observations",
            self.stream.schema,
            RECORD_KEY,
            "observed_at",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.log.insert_new(batch)

    def result(self) -> DataFrame:
        return self.log.read()
