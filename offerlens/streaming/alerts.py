"""Streaming alerts on rival fee drops and price undercuts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.competition.head_to_head import COMPARISON_KEY, build_own_rival_pairs
from offerlens.functions.calendar import (
    epoch_day,
    day_of,
    collect_distinct_dates,
    start_of_day,
    number_of,
)
from offerlens.functions.money import MONEY
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import OFFER_KEY, RECORD_KEY, filter_available
from offerlens.operators.newest import get_latest_per_key
from offerlens.operators.series import PreviousValue, Series
from offerlens.operators.skew import HeavyKeys, skew_aware_join
from offerlens.session import cached
from offerlens.sources import folders
from offerlens.sources.keyed_log import KeyedLog
from offerlens.sources.stored import StoredTable
from offerlens.streaming.job import LATE_AFTER, MicroBatchJob, is_late

MAX_PAIR_DISTANCE = timedelta(hours=2)
OFFER_BUCKETS = 1024

_TIME_ORDER = ("observed_at", "run_id")
# `day` is the leading key column, so filtering on it skips most of the alerts table.
_ALERT_KEY = ("day", *RECORD_KEY)


class FeeDropAlerts(MicroBatchJob):
    """Raises an alert when a rival offer's fee is lower than in its previous observation.

    An out-of-order observation changes the predecessor of the next one. That can create, update
    or retract an alert, so alerts are upserted by key. Late records are too stale to alert on
    and are ignored.

    Alongside the observation log, a snapshot stores each offer's latest observation before a
    cutoff date (`_horizon`), so a batch needs only the snapshot and the log from that date on.
    Both are clustered by a hash bucket of the offer key, and a batch reads only affected buckets.
    """

    def __init__(
        self, observations: DataFrame, folder: str, market: Market = DEFAULT_MARKET
    ):
        rival_offers = filter_available(observations).where(
            ~market.is_own() & ~is_late()
        )
        bucket = F.pmod(F.hash(*OFFER_KEY), F.lit(OFFER_BUCKETS)).alias("bucket")
        fees = rival_offers.select(*RECORD_KEY, "observed_at", "delivery_fee", bucket)
        super().__init__(fees.dropna(subset="delivery_fee"), folder)
        spark, schema = self.spark, fees.schema
        self.log = KeyedLog(
            spark, f"{folder}/sightings", schema, RECORD_KEY, "observed_at", ["bucket"]
        )
        self.settled = StoredTable(
            spark, f"{folder}/last_sightings", ["bucket", *OFFER_KEY]
        )
        self.table = StoredTable(spark, f"{folder}/alerts", keys=_ALERT_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Log new observations and recompute each offer's alerts from its earliest new one."""
        with cached(batch):
            batch_summary = batch.agg(
                F.collect_set(day_of("observed_at")), F.collect_set("bucket")
            )
            days, buckets = batch_summary.first()
            if not days:
                return
            bucket_filter = F.expr(f"bucket IN ({', '.join(map(str, buckets))})")
            inserted, existing = self._log_batch(batch, days, bucket_filter)
            offers = batch.dropna(subset=OFFER_KEY).groupBy(*OFFER_KEY)
            offer_stats = offers.agg(
                F.min("observed_at").alias("since"), F.count("*").alias("n_rows")
            )
            with cached(offer_stats):
                existing = skew_aware_join(
                    existing.where(bucket_filter), offer_stats.drop("n_rows"), OFFER_KEY
                )
                existing = existing.withColumn(
                    "is_affected", F.col("observed_at") >= F.col("since")
                )
                # Newly inserted rows are always affected, so they can skip the join.
                inserted = inserted.dropna(subset=OFFER_KEY).withColumn(
                    "is_affected", F.lit(True)
                )
                observations = existing.drop("since").unionByName(inserted)
                self._update_alerts(
                    observations, self._heavy_offers(offer_stats, existing), min(days)
                )
                self._settle(observations.drop("is_affected"), min(days))

    def result(self) -> DataFrame:
        df = (
            self.table.read()
            if self.table.exists()
            else self._judged(self.log.read_days(()))
        )
        alerts = df.where(F.col("fee_drop") > 0)
        return alerts.select(
            *RECORD_KEY,
            "observed_at",
            "delivery_fee",
            "previous_at",
            "previous_fee",
            "fee_drop",
        )

    def history(self, start_date: date) -> DataFrame:
        """Return at least the rows from `start_date` on and each offer's latest earlier row."""
        if not self.log.exists():
            # Spark knows this relation is empty and optimises away joins and windows over it.
            return self.log.read_days(())
        cutoff = self._horizon()
        if cutoff is None or start_date < cutoff:
            return self.log.read()
        recent = self.log.read_since(cutoff)
        return (
            recent.unionByName(self.settled.read()) if self.settled.exists() else recent
        )

    def _log_batch(
        self, batch: DataFrame, days: list[date], bucket_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Insert a batch into the log and return its `history` as (inserted, existing) rows.

        If the insert is compacted with earlier inserts, its rows are returned as existing rows.
        """
        inserts_before = self.log.inserts_of(days)
        existing = self.history(min(days))
        self.log.insert_new(batch, days, bucket_filter)
        inserts_after = self.log.inserts_of(days)
        if inserts_before.issubset(inserts_after):
            return self.log.read_inserts(inserts_after - inserts_before), existing
        return self.log.read_days(()), self.history(min(days))

    def _update_alerts(
        self, observations: DataFrame, heavy_keys: HeavyKeys, start_date: date
    ) -> None:
        is_affected = F.col("is_affected")
        predecessors = get_latest_per_key(
            observations.where(~is_affected), OFFER_KEY, _TIME_ORDER
        )
        relevant = observations.where(is_affected).unionByName(predecessors)
        fee_deltas = self._judged(relevant, heavy_keys).where(is_affected)

        needs_upsert = F.col("fee_drop") > 0
        if self.table.exists():
            recent = self.table.read().where(F.col("day") >= number_of(start_date))
            active_alerts = recent.where(needs_upsert).select(
                *RECORD_KEY, F.lit(True).alias("was_alert")
            )
            fee_deltas = fee_deltas.join(active_alerts, list(RECORD_KEY), "left")
            needs_upsert |= F.col("was_alert")
        updates = fee_deltas.where(needs_upsert).drop(
            "bucket", "is_affected", "was_alert"
        )
        self.table.upsert(updates.withColumn("day", epoch_day("observed_at")))

    def _settle(self, observations: DataFrame, start_date: date) -> None:
        """Advance the snapshot cutoff as far as the allowed lateness permits, or merge a backfill.

        The cutoff marker is written last. Until then only this batch can be retried, and any
        observations upserted ahead of the marker predate it anyway.
        """
        cutoff = self._horizon()
        new_cutoff = start_date - min(LATE_AFTER, start_date - date.min)
        if cutoff and not new_cutoff <= cutoff <= start_date:
            backfilled = observations.where(F.col("observed_at") < start_of_day(cutoff))
            updates = (
                self.log.read_since(cutoff, before=new_cutoff)
                if cutoff < new_cutoff
                else backfilled
            )
            self.settled.upsert(get_latest_per_key(updates, OFFER_KEY, _TIME_ORDER))
        if not cutoff or cutoff < new_cutoff:
            folders.create_marker_file(
                self.spark, f"{self.folder}/horizons/{new_cutoff}"
            )

    def _horizon(self) -> date | None:
        marker_paths = folders.list_matching_paths(
            self.spark, f"{self.folder}/horizons/[0-9]*"
        )
        return (
            date.fromisoformat(marker_paths[-1].rpartition("/")[2])
            if marker_paths
            else None
        )

    @staticmethod
    def _heavy_offers(offer_stats: DataFrame, existing: DataFrame) -> HeavyKeys:
        """Find skewed offer keys among affected rows. Counting duplicates safely overestimates."""
        affected = existing.where("is_affected").select(
            *OFFER_KEY, F.lit(1).alias("n_rows")
        )
        return HeavyKeys.of(
            offer_stats.drop("since").unionByName(affected), OFFER_KEY, "n_rows"
        )

    @staticmethod
    def _judged(
        observations: DataFrame, heavy_keys: HeavyKeys | None = None
    ) -> DataFrame:
        fee = F.col("delivery_fee")
        return (
            Series.of(observations, OFFER_KEY, _TIME_ORDER, heavy_keys)
            .with_columns(
                previous_at=PreviousValue(F.col("observed_at")),
                previous_fee=PreviousValue(fee),
            )
            .rows()
            .withColumn("fee_drop", (F.col("previous_fee") - fee).try_cast(MONEY))
        )


class RivalUndercuts(MicroBatchJob):
    """Finds own offers that a rival undercuts in the same run, within `MAX_PAIR_DISTANCE`.

    Each batch is joined against the offer log, so either side of a pair can arrive first.
    """

    def __init__(
        self,
        own: DataFrame,
        rivals: DataFrame,
        folder: str,
        market: Market = DEFAULT_MARKET,
    ):
        offers = filter_available(own.unionByName(rivals)).dropna(
            subset="final_price_total"
        )
        super().__init__(
            offers.select(*RECORD_KEY, "observed_at", "final_price_total"), folder
        )
        self.market = market
        self.offers = KeyedLog(
            self.spark,
            f"{folder}/offers",
            self.stream.schema,
            RECORD_KEY,
            "observed_at",
        )
        pair_schema = self._undercuts(self.stream).schema
        pair_key = [*COMPARISON_KEY, "rival"]
        self.pairs = KeyedLog(
            self.spark, f"{folder}/undercuts", pair_schema, pair_key, "own_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Pair new offers with each other and with logged offers, then write both logs.

        A failure between the two writes is safe: a retried batch produces the same pairs.
        """
        with cached(batch):
            days = collect_distinct_dates(batch, "observed_at")
            lookup_days = {
                day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
            }
            candidates = batch
            if self.offers.exists():
                join_keys = batch.select(*COMPARISON_KEY).distinct()
                matched_offers = skew_aware_join(
                    self.offers.read_days(lookup_days),
                    join_keys,
                    COMPARISON_KEY,
                    "left_semi",
                )
                candidates = batch.unionByName(matched_offers)
            # Write offers last, because doing so invalidates every cache that reads their log.
            with cached(self._undercuts(candidates)) as pairs:
                self.pairs.insert_new(pairs, lookup_days)
            self.offers.insert_new(batch, days)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _undercuts(self, offers: DataFrame) -> DataFrame:
        own, rival = F.col("own"), F.col("rival")
        undercut = own.final_price_total - rival.final_price_total
        in_time_range = F.abs(own.observed_at - rival.observed_at) <= F.lit(
            MAX_PAIR_DISTANCE
        )
        return (
            build_own_rival_pairs(
                offers, self.market, "observed_at", "final_price_total"
            )
            .where(in_time_range & (undercut > 0))
            .select(
                *COMPARISON_KEY,
                rival.platform.alias("rival"),
                own.observed_at.alias("own_at"),
                rival.observed_at.alias("rival_at"),
                own.final_price_total.alias("own_total"),
                rival.final_price_total.alias("rival_total"),
                undercut.try_cast(MONEY).alias("undercut"),
            )
        )
