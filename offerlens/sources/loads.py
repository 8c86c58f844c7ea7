"""An incrementally loaded table that supports batch and streaming reads."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.operators.sieve import bloom_anti_join
from offerlens.sources.folders import exists
from offerlens.sources.stored import VersionedDirectory

# Default cutoff for incremental jobs: they load rows that arrived on or after this date.
LOAD_FROM = date(2025, 4, 14)

ROW_ID, REPLACES = "row_id", "replaces"

_ID_SCHEMA = StructType().add("load", "string").add("number", "long")


@dataclass(frozen=True)
class IncrementalTable:
    """An append-only table in which each load is a directory that becomes visible on commit.

    Stored rows are never rewritten, so a stream reads each row once. To correct a row, a later
    load appends a new row whose `REPLACES` column holds the original row's `ROW_ID`.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return exists(self.spark, f"{self.path}/edition=*/_SUCCESS")

    def add(self, df: DataFrame) -> None:
        """Append `df` as one load. The `REPLACES` column is only required for corrections."""
        row_id = F.struct(F.lit(uuid.uuid4().hex), F.monotonically_increasing_id())
        replaced_id = F.col(REPLACES) if REPLACES in df.columns else F.lit(None)
        id_cols = [
            row_id.cast(_ID_SCHEMA).alias(ROW_ID),
            replaced_id.cast(_ID_SCHEMA).alias(REPLACES),
        ]
        output_df = df.select(*self.schema.names, *id_cols).to(self._stored_schema)
        VersionedDirectory(self.spark, self.path).add(output_df.write.format("parquet"))

    def read(self) -> DataFrame:
        """Read the rows that have not been replaced, including their `ROW_ID`."""
        return self._current(self._all())

    def stream(self, **options) -> DataFrame:
        """Stream the current rows, followed by rows from later loads, including corrections."""
        reader = self.spark.readStream.schema(self._stored_schema).options(**options)
        return self._current(reader.parquet(f"{self.path}/edition=*/*.parquet"))

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType([*self.schema]).add(ROW_ID, _ID_SCHEMA).add(REPLACES, _ID_SCHEMA)
        )

    def _all(self) -> DataFrame:
        load_dirs = VersionedDirectory(self.spark, self.path).complete()
        return self.spark.read.schema(self._stored_schema).parquet(*load_dirs)

    def _current(self, df: DataFrame) -> DataFrame:
        corrections = self._all().where(F.col(f"{REPLACES}.number").isNotNull())
        replaced_ids = corrections.select(F.col(REPLACES).alias(ROW_ID))
        return bloom_anti_join(df, replaced_ids).select(*self.schema.names, ROW_ID)
