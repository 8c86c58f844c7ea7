"""Time-windowed metrics, updated incrementally as records arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.calendar import epoch_day, collect_distinct_dates, is_in_days
from offerlens.functions.measures import (
    DELIVERY_FEE,
    ETA,
    FREE_PCT,
    TOTAL,
    with_tallies,
)
from offerlens.functions.money import ratio
from offerlens.observations import filter_available
from offerlens.operators.skew import skew_aware_join
from offerlens.session import cached
from offerlens.sources.keyed_log import KeyedLog
from offerlens.sources.stored import StoredTable
from offerlens.streaming.job import MicroBatchJob


class RollingKpis(MicroBatchJob):
    """Computes KPIs per platform and city over 24-hour windows that slide every eight hours.

    The table stores each window's running sums and the ID of the last batch applied to them. A
    batch reads and upserts only the affected windows, regardless of their age.
    """

    KEYS = ("window_start", "platform", "city")
    MEANS = {
        "avg_fee": DELIVERY_FEE,
        "avg_total": TOTAL,
        "avg_eta": ETA,
        "free_pct": FREE_PCT,
    }

    def __init__(self, observations: DataFrame, folder: str):
        sum_columns = [
            name for measure in self.MEANS.values() for name in measure.tallies
        ]
        records = with_tallies(filter_available(observations).dropna(subset="city"))
        self.sums = ["n_records", *sum_columns]
        with_counts = records.withColumn("n_records", F.lit(1))
        super().__init__(
            with_counts.select("observed_at", "platform", "city", *self.sums), folder
        )
        self.table = StoredTable(
            self.spark, f"{folder}/rolling_kpis", ["day", *self.KEYS]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_sums = self._window_sums(batch)
        if not self.table.exists():
            self.table.upsert(self._with_figures(batch_sums, batch_id))
            return
        with cached(batch_sums):
            days = collect_distinct_dates(batch_sums, "window_start")
            stored = self.table.read().where(is_in_days(F.col("day"), days))
            stored = stored.select(
                *self.KEYS, F.struct("batch_id", *self.sums).alias("stored")
            )
            totals = {
                name: (F.zeroifnull(name) + F.zeroifnull(f"stored.{name}")).cast(dtype)
                for name, dtype in batch_sums.select(*self.sums).dtypes
            }
            merged = batch_sums.join(stored, list(self.KEYS), "left")
            merged = merged.where(F.coalesce("stored.batch_id", F.lit(-1)) < batch_id)
            self.table.upsert(self._with_figures(merged.withColumns(totals), batch_id))

    def result(self) -> DataFrame:
        if self.table.exists():
            kpis = self.table.read()
        else:
            empty_df = self.spark.createDataFrame([], self.stream.schema)
            kpis = self._with_figures(self._window_sums(empty_df), 0)
        return kpis.select(*self.KEYS, "n_records", *self.MEANS)

    def _window_sums(self, records: DataFrame) -> DataFrame:
        return (
            records.withColumn(
                "window_start", F.window("observed_at", "24 hours", "8 hours").start
            )
            .groupBy(*self.KEYS)
            .agg(*(F.sum(name).alias(name) for name in self.sums))
        )

    def _with_figures(self, sums: DataFrame, batch_id: int) -> DataFrame:
        means = (
            ratio(*map(F.col, mean.tallies)).alias(name)
            for name, mean in self.MEANS.items()
        )
        last_batch_id = F.lit(batch_id).cast("long").alias("batch_id")
        day = epoch_day("window_start").alias("day")
        return sums.select(day, *self.KEYS, *means, *self.sums, last_batch_id)


class CollectionHealth(MicroBatchJob):
    """Counts visits and failures per platform and 10-minute window; flags outages if most fail."""

    def __init__(self, visits: DataFrame, folder: str):
        failed = F.isnotnull("failure")
        outcomes = visits.select(
            "visit_id",
            "platform",
            "visited_at",
            failed.alias("failed"),
            (~failed & ~F.col("site_loaded")).alias("unreachable"),
        )
        super().__init__(outcomes, folder)
        self.log = KeyedLog(
            self.spark, f"{folder}/visits", outcomes.schema, ["visit_id"], "visited_at"
        )
        self.table = StoredTable(
            self.spark, f"{folder}/health", keys=["window_start", "platform"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Insert new visits into the log, then recompute the affected windows."""
        with cached(batch):
            days = collect_distinct_dates(batch, "visited_at")
            self.log.insert_new(batch, days)
            affected_keys = batch.select(_health_window(), "platform").distinct()
            windows = self._windows(self.log.read_days(days))
            updates = skew_aware_join(
                windows, affected_keys, self.table.keys, "left_semi"
            )
            self.table.upsert(updates.select(*windows.columns))

    def result(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else self._windows(self.log.read_days(()))
        )

    @staticmethod
    def _windows(visits: DataFrame) -> DataFrame:
        n_unsuccessful = F.col("n_failed") + F.col("n_unreachable")
        return (
            visits.select("*", _health_window())
            .groupBy("platform", "window_start")
            .agg(
                F.count("*").alias("n_visits"),
                F.count_if("failed").alias("n_failed"),
                F.count_if("unreachable").alias("n_unreachable"),
            )
            .withColumn("is_outage", n_unsuccessful * 2 > F.col("n_visits"))
        )


def _health_window() -> Column:
    return F.window("visited_at", "10 minutes").start.alias("window_start")
