"""The observation history written by the collection pipeline and read by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlens.observations import RECORD_KEY
from offerlens.operators.newest import get_latest_per_key
from offerlens.operators.sieve import bloom_deduplicate
from offerlens.operators.skew import skew_aware_join
from offerlens.session import materialise_to_parquet
from offerlens.sources.loads import REPLACES, ROW_ID, IncrementalTable
from offerlens.sources.schemas import LOCAL_TIME, LONG, RECORD_FIELDS, schema

_SCHEMA = schema(run_id=LONG, **RECORD_FIELDS, loaded_at=LOCAL_TIME, visit_id=LONG)


class CollectedHistory:
    """A data folder's `observations` table, with one row per run, platform, address and product."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = IncrementalTable(spark, f"{folder}/observations", _SCHEMA)

    def start(self, observations: DataFrame) -> None:
        """Seed the table with `observations` if it does not exist. Seed rows are never replaced."""
        if not self.table.exists():
            seed_records = bloom_deduplicate(observations, RECORD_KEY)
            self.table.add(
                seed_records.withColumn("visit_id", F.lit(None).cast("long"))
            )

    def add(self, records: DataFrame, loaded_at: Column) -> None:
        """Upsert collected records, preferring successful attempts and then the latest per key.

        Only stored rows from the batch's runs are compared, and only new or higher-priority
        records are written, so batches are idempotent and can be applied in any order.
        """
        priority = F.struct(
            F.col("scrape_status") == "success", "observed_at", "visit_id"
        )
        run_range = Observation()
        range_aggs = [F.min("run_id").alias("first"), F.max("run_id").alias("last")]
        deduplicated = materialise_to_parquet(
            get_latest_per_key(records, RECORD_KEY, [priority]).observe(
                run_range, *range_aggs
            )
        )
        run_ids = deduplicated.select("run_id").distinct()
        # Unlike the join, a range filter is pushed down to the scan, which skips files and pages.
        in_run_range = F.col("run_id").between(
            run_range.get["first"], run_range.get["last"]
        )
        existing = skew_aware_join(
            self.table.read().where(in_run_range), run_ids, ["run_id"], "left_semi"
        )
        existing = existing.select(
            *RECORD_KEY, F.col(ROW_ID).alias(REPLACES), priority.alias("stored")
        )
        should_upsert = F.isnull(REPLACES) | F.isnotnull("stored.visit_id") & (
            priority > F.col("stored")
        )
        upserts = deduplicated.join(existing, list(RECORD_KEY), "left").where(
            should_upsert
        )
        self.table.add(upserts.withColumn("loaded_at", loaded_at))

    def read(self) -> DataFrame:
        """Return all rows. `visit_id` is null for seed rows."""
        return self.table.read().drop(ROW_ID)
