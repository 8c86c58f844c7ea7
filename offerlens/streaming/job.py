"""Base classes and shared helpers for the streaming jobs.

Records may arrive days late and must still be included, so none of the jobs sets a watermark.
Per-record state is therefore kept in stored tables partitioned by week, not in Spark's state
store, which would grow to hold the entire history. Every write is idempotent: retrying a batch
after a restart neither loses nor duplicates data.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LATE_AFTER = timedelta(hours=24)


def is_late() -> Column:
    """Return whether an observation was loaded more than `LATE_AFTER` after its event time."""
    return F.col("loaded_at") > F.col("observed_at") + F.lit(LATE_AFTER)


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and output in one folder."""

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer configured with this job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that triggers at the interval `every` until it is stopped."""
        return self._resumable().trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self._resumable().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _resumable(self) -> DataStreamWriter:
        return self.writer().option("checkpointLocation", f"{self.folder}/progress")


class MicroBatchJob(StreamJob):
    """A job that updates stored tables with `foreachBatch`, without using Spark's state store."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with a micro-batch, which may be a retry of the previous one."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self.apply)
