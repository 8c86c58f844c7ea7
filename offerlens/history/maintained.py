"""Incrementally maintained tables. Applying a batch is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.calendar import (
    epoch_day,
    day_of,
    collect_distinct_dates,
    is_in_days,
)
from offerlens.functions.money import mean_amount
from offerlens.observations import OFFER_KEY, is_available, deduplicate_records
from offerlens.operators.newest import get_latest_per_key_large
from offerlens.operators.skew import fits_broadcast
from offerlens.sources.stored import StoredTable


class CurrentOffers:
    """The latest known offer for each platform, address and product."""

    COLUMNS = (
        *OFFER_KEY,
        "run_id",
        "observed_at",
        "restaurant_available",
        "price_product",
        "delivery_fee",
        "service_fee",
        "final_price_total",
        "estimated_delivery_min",
        "estimated_delivery_max",
        "discounts_active",
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, OFFER_KEY)

    def apply(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch of observations and return the updated table.

        The latest record is chosen by event time, not arrival time. Error records contain no
        offer data and are skipped. Only new or updated offers are written.
        """
        order_cols = ["observed_at", "run_id"]
        records = batch.where(F.col("scrape_status") != "error").select(*self.COLUMNS)
        offers = get_latest_per_key_large(records, OFFER_KEY, order_cols)
        if self.table.exists():
            existing = self.table.read().select(
                *OFFER_KEY, F.struct(*order_cols).alias("stored")
            )
            # For a small batch, filter the table with a broadcast semi join before the shuffle.
            if fits_broadcast(batch_keys := records.select(*OFFER_KEY)):
                existing = existing.join(
                    F.broadcast(batch_keys), list(OFFER_KEY), "left_semi"
                )
            is_newer = F.isnull("stored") | (F.struct(*order_cols) > F.col("stored"))
            offers = (
                offers.join(existing, list(OFFER_KEY), "left")
                .where(is_newer)
                .drop("stored")
            )
        self.table.upsert(offers)
        return self.table.read()


class DailyKpis:
    """Counts and means per day and platform. `refreshed` flags days updated by a later batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, keys=["obs_date", "platform"])

    def start(self, observations: DataFrame) -> DataFrame:
        """Build the table from the initial batch and return it."""
        return self.table.replace(self._figures(observations, refreshed=False))

    def refresh(self, batch: DataFrame, observations: DataFrame) -> DataFrame:
        """Recompute the days affected by `batch` and return the updated table.

        `observations` is everything loaded so far, including `batch`. Adding the batch to stored
        sums would be cheaper, but would double-count redelivered records.
        """
        affected_days = collect_distinct_dates(batch, "observed_at")
        affected_records = observations.where(
            is_in_days(epoch_day("observed_at"), affected_days)
        )
        self.table.upsert(self._figures(affected_records, refreshed=True))
        return self.table.read()

    @staticmethod
    def _figures(observations: DataFrame, refreshed: bool) -> DataFrame:
        is_valid = is_available()
        price = F.col("price_product")
        fee = F.col("delivery_fee")
        obs_date = day_of("observed_at").alias("obs_date")
        records = deduplicate_records(observations, obs_date, is_valid, price, fee)
        return records.groupBy("obs_date", "platform").agg(
            F.count("*").alias("n_records"),
            F.count_if(is_valid).alias("n_valid"),
            mean_amount(F.when(is_valid, price)).alias("avg_price"),
            mean_amount(F.when(is_valid, fee)).alias("avg_fee"),
            F.lit(refreshed).alias("refreshed"),
        )
