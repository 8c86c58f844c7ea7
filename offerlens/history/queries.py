"""Time series queries and table maintenance jobs that run on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.collection.records import (
    INPUT_TABLES,
    build_observation_records,
    parse_store_pages,
)
from offerlens.functions.calendar import to_local_time, start_of_day
from offerlens.history import timelines, trends
from offerlens.history.archive import ObservationHistory
from offerlens.history.collected import CollectedHistory
from offerlens.history.maintained import CurrentOffers, DailyKpis
from offerlens.session import new_scratch_path, materialise_to_parquet
from offerlens.sources.loads import LOAD_FROM
from offerlens.sources.stored import StoredTable
from offerlens.sources.tables import Tables


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly prices and fees per platform and city."""
    tables = Tables(spark, data_dir)
    return trends.weekly_trends(tables["observations"], tables.market)


def peak_hour_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fees and delivery times at lunch and dinner with off-peak hours."""
    tables = Tables(spark, data_dir)
    return trends.peak_hour_surge(tables["observations"], tables.market)


def zone_fee_drop_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an alert for each day and zone in which a rival's fee fell well below its baseline."""
    output = output or new_scratch_path(spark, "fee-alerts")
    tables = Tables(spark, data_dir)
    alerts = trends.detect_zone_fee_drops(tables["observations"], tables.market)
    return StoredTable(spark, f"{output}/zone_fee_drop_alerts").replace(alerts)


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each offer's price periods with valid-from and valid-to timestamps (SCD Type 2)."""
    output = output or new_scratch_path(spark, "price-history")
    periods = timelines.build_price_periods(Tables(spark, data_dir)["observations"])
    return StoredTable(spark, f"{output}/price_history").replace(periods)


def rival_offer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each own-platform offer to each rival's latest total as of its observation time."""
    tables = Tables(spark, data_dir)
    return timelines.rival_offers_as_of(tables["observations"], tables.market)


def price_change_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each platform follows another's price changes."""
    tables = Tables(spark, data_dir)
    return timelines.price_change_responses(tables["observations"], tables.market)


def unavailability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's periods of unavailability per address, with reopening times."""
    return timelines.unavailability_spells(Tables(spark, data_dir)["observations"])


def collect_into_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_from: date = LOAD_FROM,
) -> DataFrame:
    """Upsert collected records into the history read by trends, checks and streams.

    Visits are loaded in two batches: those before `load_from`, then the rest. `output` is
    written as a data folder and may be the input folder itself.
    """
    tables = Tables(spark, data_dir)
    inputs = {name: tables[name] for name in INPUT_TABLES}
    history = CollectedHistory(
        spark, output or new_scratch_path(spark, "collected-history")
    )
    history.start(tables["observations"])
    pages = parse_store_pages(
        inputs["captures"], inputs["products"], inputs["menu_lines"]
    )
    # Hint a sort-merge join: Spark would broadcast the pages based on their Parquet size, but
    # they are many times larger once decompressed.
    stores = materialise_to_parquet(pages).hint("merge")
    is_before_cutoff = F.col("visited_at") < start_of_day(load_from)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        records = build_observation_records(
            **inputs | {"visits": inputs["visits"].where(batch_filter)}, stores=stores
        )
        history.add(
            records, to_local_time(F.current_timestamp(), tables.market.time_zone)
        )
    return history.read().drop("loaded_at")


def merge_snapshots_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all snapshot files into the observation history and return reconciliation counts."""
    tables = Tables(spark, data_dir)
    history = ObservationHistory(spark, output or new_scratch_path(spark, "history"))
    history.add_observations(tables["observations"])
    return history.merge_snapshots(tables["snapshot_files"])


def upsert_current_offers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_from: date = LOAD_FROM,
) -> DataFrame:
    """Upsert records loaded on or after `load_from` into the current offers table.

    If the table does not exist in `output`, it is first built from the earlier records.
    """
    output = output or new_scratch_path(spark, "current-offers")
    initial_batch, incremental_batch = _split_by_load_time(
        Tables(spark, data_dir)["observations"], load_from
    )
    offers = CurrentOffers(spark, f"{output}/current_offers")
    if not offers.table.exists():
        offers.apply(initial_batch)
    return offers.apply(incremental_batch)


def refresh_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_from: date = LOAD_FROM,
) -> DataFrame:
    """Recompute the daily KPIs affected by records loaded on or after `load_from`.

    If the table does not exist in `output`, it is first built from the earlier records.
    """
    output = output or new_scratch_path(spark, "daily-kpis")
    observations = Tables(spark, data_dir)["observations"]
    initial_batch, incremental_batch = _split_by_load_time(observations, load_from)
    daily_kpis = DailyKpis(spark, f"{output}/daily_kpis")
    if not daily_kpis.table.exists():
        daily_kpis.start(initial_batch)
    return daily_kpis.refresh(incremental_batch, observations)


def _split_by_load_time(
    observations: DataFrame, load_from: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("loaded_at") < start_of_day(load_from)
    return observations.where(is_before_cutoff), observations.where(~is_before_cutoff)
