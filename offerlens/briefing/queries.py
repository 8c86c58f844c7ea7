"""Named queries that build the executive briefing or one of its tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.briefing import comparisons, overview, publish
from offerlens.session import new_scratch_path
from offerlens.sources.tables import Tables


def publish_executive_briefing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the briefing tables and return the executive summary per platform."""
    output = output or new_scratch_path(spark, "briefing")
    tables = Tables(spark, data_dir)
    return publish.write_briefing(tables["observations"], tables, output)


def address_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored addresses per city and per zone type, ranked by descending count."""
    return overview.address_coverage(
        *Tables(spark, data_dir).read("addresses", "zone_types")
    )


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: priced records, focus price, both fees, ETA and free delivery."""
    tables = Tables(spark, data_dir)
    return overview.platform_summary(tables["observations"], tables.market)


def focus_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the focus product's price per platform."""
    tables = Tables(spark, data_dir)
    observations, platforms = tables.read("observations", "platforms")
    return overview.focus_price_distribution(observations, platforms, tables.market)


def availability_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restaurant availability rate per platform and city."""
    return overview.availability_by_city(Tables(spark, data_dir)["observations"])


def briefing_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute findings per platform, with our own platform's gaps based on rounded metrics."""
    tables = Tables(spark, data_dir)
    return comparisons.findings(tables["observations"], tables.market)


def briefing_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series for the briefing's three comparison charts in long format."""
    tables = Tables(spark, data_dir)
    return comparisons.chart_series(
        *tables.read("observations", "platforms"), tables.market
    )


def briefing_chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build legend, axis and value labels for each bar of the briefing's comparison charts."""
    label_tables = Tables(spark, data_dir).read("zone_types", "listed_cities")
    return comparisons.build_chart_labels(
        briefing_chart_series(spark, data_dir), *label_tables
    )


def cost_structure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the focus product's cost per platform, with our total minus each platform's."""
    tables = Tables(spark, data_dir)
    return comparisons.cost_structure_gap(tables["observations"], tables.market)
