"""Merge analysts' snapshot files into the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.calendar import day_of
from offerlens.functions.text import matching_condition_names
from offerlens.observations import OFFER_KEY
from offerlens.sources import snapshots
from offerlens.sources.keyed_log import KeyedLog
from offerlens.sources.schemas import BOOLEAN, LOCAL_TIME, RECORD_FIELDS, schema
from offerlens.sources.stored import StoredTable

# Snapshot files have no run id, so the timestamp distinguishes observations of the same offer.
DEDUP_KEY = (*OFFER_KEY, "observed_at")


class ObservationHistory:
    """Append-only history with one row per `DEDUP_KEY`, from the first source to deliver it."""

    def __init__(self, spark: SparkSession, folder: str):
        history_schema = schema(**RECORD_FIELDS, from_snapshot=BOOLEAN)
        self.log = KeyedLog(
            spark, f"{folder}/history", history_schema, DEDUP_KEY, "observed_at"
        )
        self.mark = StoredTable(spark, f"{folder}/loaded_until")
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", keys=["folder", "file_name", "record_pos"]
        )

    def add_observations(self, observations: DataFrame) -> None:
        """Insert observations loaded at or after the watermark, skipping existing keys.

        The watermark advances only after an insert completes, so the first call seeds the
        history once.
        """
        if self.mark.exists() and (watermark := self.mark.read().first().loaded_at):
            observations = observations.where(
                F.col("loaded_at") >= F.lit(watermark).cast(LOCAL_TIME)
            )
        self.log.insert_new(observations.withColumn("from_snapshot", F.lit(False)))
        self.mark.replace(
            observations.agg(F.max("loaded_at").cast("string").alias("loaded_at"))
        )

    def merge_snapshots(self, files: DataFrame) -> DataFrame:
        """Insert new snapshot records and return reconciliation counts per platform and day.

        Unreadable files are skipped with a warning, and records with a null key column are
        quarantined. The result counts the rows loaded as observations, how many of those also
        appear in the files, and the rows inserted from snapshots.
        """
        records = snapshots.load_records(files.where(snapshots.is_json())).records
        missing_fields = matching_condition_names(
            {name: F.isnull(name) for name in DEDUP_KEY}
        )
        invalid_records = records.where(F.size(missing_fields) > 0).withColumn(
            "missing_fields", missing_fields
        )
        self.quarantine.upsert(invalid_records)
        valid_records = records.dropna(subset=DEDUP_KEY)
        self.log.insert_new(valid_records.withColumn("from_snapshot", F.lit(True)))
        return self._balance(valid_records.select(*DEDUP_KEY))

    def _balance(self, snapshot_keys: DataFrame) -> DataFrame:
        # Every snapshot key is stored by now, so it matched an observation unless it was inserted
        # from a snapshot. The full history therefore only needs an aggregation, not a join.
        history = self.log.read()
        from_snapshot = F.col("from_snapshot")
        matched_keys = snapshot_keys.subtract(
            history.where(from_snapshot).select(*DEDUP_KEY)
        )
        return (
            history.unionByName(matched_keys, allowMissingColumns=True)
            .groupBy("platform", day_of("observed_at").alias("obs_date"))
            .agg(
                F.count_if(~from_snapshot).alias("n_before"),
                F.count_if(from_snapshot.isNull()).alias("n_matched"),
                F.count_if(from_snapshot).alias("n_inserted"),
                F.count(from_snapshot).alias("n_after"),
            )
        )
