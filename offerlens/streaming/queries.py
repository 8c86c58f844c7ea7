"""Entry points that run each streaming job over all available data in a data folder.

Rerunning a job with the same `output` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import new_scratch_path
from offerlens.sources.tables import Tables
from offerlens.streaming.alerts import FeeDropAlerts, RivalUndercuts
from offerlens.streaming.ingest import ObservationDeduplicator, SnapshotIngest
from offerlens.streaming.monitors import CollectionHealth, RollingKpis


def stream_snapshot_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each per-platform snapshot file into a typed table exactly once."""
    output = output or new_scratch_path(spark, "snapshot-ingest")
    return SnapshotIngest(
        Tables(spark, data_dir).stream("snapshot_files"), output
    ).catch_up()


def stream_dedupe_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the observation stream and flag late-arriving records."""
    output = output or new_scratch_path(spark, "deduplication")
    observations = Tables(spark, data_dir).stream("observations")
    return ObservationDeduplicator(observations, output).catch_up()


def stream_rolling_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update KPIs per platform and city over 24-hour windows that slide every eight hours."""
    output = output or new_scratch_path(spark, "rolling-kpis")
    return RollingKpis(
        Tables(spark, data_dir).stream("observations"), output
    ).catch_up()


def stream_collection_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the visit log for periods when a platform is down or blocks collection."""
    output = output or new_scratch_path(spark, "collection-health")
    return CollectionHealth(Tables(spark, data_dir).stream("visits"), output).catch_up()


def stream_fee_drop_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a rival has lowered an offer's fee since its previous observation."""
    output = output or new_scratch_path(spark, "fee-drop-alerts")
    tables = Tables(spark, data_dir)
    return FeeDropAlerts(
        tables.stream("observations"), output, tables.market
    ).catch_up()


def stream_rival_undercuts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the own and rival offer streams and return the offers that a rival undercuts."""
    output = output or new_scratch_path(spark, "rival-undercuts")
    tables = Tables(spark, data_dir)
    own = tables.stream("observations").where(tables.market.is_own())
    rivals = tables.stream("observations").where(~tables.market.is_own())
    return RivalUndercuts(own, rivals, output, tables.market).catch_up()
