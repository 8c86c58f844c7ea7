"""Entry points that build the market report or its individual tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.report import analysis_table, charts, findings, kpis, publish
from offerlens.session import new_scratch_path
from offerlens.sources.tables import Tables


def publish_market_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the KPIs, five findings and seven chart tables, and return the report header."""
    output = output or new_scratch_path(spark, "market-report")
    tables = Tables(spark, data_dir)
    return publish.write_report(tables["observations"], tables, output)


def publish_folder_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full report for each snapshot folder and return the headers."""
    output = output or new_scratch_path(spark, "folder-reports")
    tables = Tables(spark, data_dir)
    return publish.write_folder_reports(tables["snapshot_files"], tables, output)


def report_from_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write KPIs, findings and charts for each snapshot folder and return the KPIs."""
    output = output or new_scratch_path(spark, "snapshot-reports")
    tables = Tables(spark, data_dir)
    return publish.write_folder_kpis(tables["snapshot_files"], tables, output)


def kpi_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform's focus price, mean price, fee, ETA, free delivery and availability."""
    tables = Tables(spark, data_dir)
    return kpis.kpi_by_platform(tables["observations"], tables.market)


def kpi_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs in long format (one row per platform and KPI) for metric stores."""
    tables = Tables(spark, data_dir)
    return kpis.kpi_long(tables["observations"], tables.market)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four dashboard cards for every configured platform."""
    tables = Tables(spark, data_dir)
    return kpis.build_kpi_cards(
        *tables.read("observations", "platforms"), tables.market
    )


def competitor_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the own platform trails a rival on fee, speed, price, free delivery and promotions."""
    tables = Tables(spark, data_dir)
    return findings.competitor_findings(tables["observations"], tables.market)


def finding_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each of the five findings for statistical significance across addresses."""
    tables = Tables(spark, data_dir)
    return findings.compute_finding_confidence(tables["observations"], tables.market)


def price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per platform and product."""
    return charts.price_by_product(
        *Tables(spark, data_dir).read("observations", "platforms")
    )


def fee_by_zone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery fee per platform and zone type."""
    inputs = Tables(spark, data_dir).read("observations", "platforms", "zone_types")
    return charts.fee_by_zone_type(*inputs)


def eta_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery ETA per platform and city."""
    inputs = Tables(spark, data_dir).read("observations", "platforms", "listed_cities")
    return charts.eta_by_city(*inputs)


def free_delivery_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free delivery percentage per platform and city."""
    inputs = Tables(spark, data_dir).read("observations", "platforms", "listed_cities")
    return charts.free_delivery_by_city(*inputs)


def total_cost_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus product's mean total cost by zone type and platform."""
    tables = Tables(spark, data_dir)
    return charts.total_cost_heatmap(
        *tables.read("observations", "zone_types"), tables.market
    )


def fee_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus product's cost per platform, split into price and fees."""
    tables = Tables(spark, data_dir)
    return charts.fee_breakdown(
        *tables.read("observations", "platforms"), tables.market
    )


def enrich_valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with labels, ETA midpoint, free-delivery flag and promotion count."""
    inputs = Tables(spark, data_dir).read("observations", "platforms", "zone_types")
    return analysis_table.enrich_observations(*inputs)
