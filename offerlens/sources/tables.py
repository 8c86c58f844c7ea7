"""Access to the input tables in a data folder."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from offerlens.market import DEFAULT_MARKET, Market
from offerlens.sources.folders import exists, require_path
from offerlens.sources.loads import ROW_ID, IncrementalTable
from offerlens.sources.schemas import TABLE_SCHEMAS

logger = logging.getLogger(__name__)

# This table is optional because it only defines the sort order of chart rows.
ORDER_TABLE = "listed_cities"


@dataclass(frozen=True)
class Tables:
    """A folder with a `<name>.parquet` file or directory for each table in `TABLE_SCHEMAS`.

    Imports and histories use an `IncrementalTable` at `<name>` instead, which takes precedence.
    """

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self._path(name)) or self.loaded(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise FileNotFoundError if it is missing."""
        if self.loaded(name).exists():
            return self.loaded(name).read().drop(ROW_ID)
        if name == ORDER_TABLE and name not in self:
            return self._empty(name)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._existing_path(name)
        )

    @cached_property
    def market(self) -> Market:
        """The market settings from `market.json`, or the defaults if the file is missing."""
        path = f"{self.folder}/market.json"
        if not exists(self.spark, path):
            return DEFAULT_MARKET
        return Market.from_json(
            self.spark.read.text(path, wholetext=True).first().value
        )

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables and return them in the same order."""
        return [self[name] for name in names]

    def or_empty(self, name: str, warning_detail: str) -> DataFrame:
        """Read a table. If it is missing, log `warning_detail` and return an empty DataFrame."""
        if name in self:
            return self[name]
        logger.warning(
            "There is no table '%s' in %s; %s", name, self.folder, warning_detail
        )
        return self._empty(name)

    def loaded(self, name: str) -> IncrementalTable:
        """Return the `IncrementalTable` for `name`."""
        return IncrementalTable(
            self.spark, f"{self.folder}/{name}", TABLE_SCHEMAS[name]
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its files, for schema validation."""
        if self.loaded(name).exists():
            return self[name]
        return self.spark.read.parquet(self._existing_path(name))

    def stream(
        self, name: str, max_batch_bytes: int = 256 << 30, max_file_age: str = "90d"
    ) -> DataFrame:
        """Read a table as a file stream, with a soft limit of `max_batch_bytes` per micro-batch.

        A new stream processes all files. After that it only tracks and processes files modified
        within `max_file_age` of the latest file, regardless of the event time of their rows.
        """
        options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": max_file_age}
        if self.loaded(name).exists():
            return self.loaded(name).stream(**options).drop(ROW_ID)
        self._existing_path(name)
        # Spark streams a plain path only if it is a directory; a glob also matches a single file.
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
        return reader.parquet(self._path(f"{{{name}}}"))

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table if it is missing. Raise FileExistsError if it exists with other rows."""
        df = df.to(TABLE_SCHEMAS[name])
        if name not in self:
            self.loaded(name).add(df)
        elif not (
            df.exceptAll(self[name]).isEmpty() and self[name].exceptAll(df).isEmpty()
        ):
            raise FileExistsError(f"Table '{name}' already exists in {self.folder}")

    def _empty(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet()

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _existing_path(self, name: str) -> str:
        require_path(self.spark, self._path(name), f"Table '{name}'")
        return self._path(name)
