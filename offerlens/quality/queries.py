"""Data-quality queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.observations import RECORD_KEY
from offerlens.quality import fields, gate, runs, signals
from offerlens.session import new_scratch_path
from offerlens.sources.tables import Tables


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid records, quarantine invalid ones, and return the latter with their failed rules."""
    output = output or new_scratch_path(spark, "quality-gate")
    tables = Tables(spark, data_dir)
    observations = tables.as_stored("observations")
    quarantined = gate.validate_and_quarantine(observations, output, tables.market)
    return quarantined.select(*RECORD_KEY, "observed_at", "failed_rules")


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate, counting the records that each rule checks and would reject."""
    tables = Tables(spark, data_dir)
    return gate.count_rule_failures(tables["observations"], tables.market)


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required column presence and null counts for observations, addresses and products."""
    tables = Tables(spark, data_dir)
    stored_tables = {name: tables.as_stored(name) for name in fields.REQUIRED_COLUMNS}
    return fields.check_required_fields(stored_tables)


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored service fees and totals that do not match the cost formula."""
    return fields.find_cost_mismatches(
        *Tables(spark, data_dir).read("observations", "platforms")
    )


def dimension_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical address and product attributes that differ from the current configuration."""
    inputs = Tables(spark, data_dir).read("observations", "addresses", "products")
    return fields.detect_dimension_drift(*inputs)


def run_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's address list size, product count and coverage of required cities."""
    tables = Tables(spark, data_dir)
    return runs.check_run_config(
        *tables.read("runs", "addresses", "products"), tables.market
    )


def run_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's row count per platform equals addresses times products."""
    return runs.check_row_counts(
        *Tables(spark, data_dir).read("runs", "addresses", "observations")
    )


def missing_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's missing and unplanned record keys."""
    return runs.find_grid_differences(
        *Tables(spark, data_dir).read("runs", "addresses", "observations")
    )


def market_expectation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check observations against known market facts to detect collection errors."""
    tables = Tables(spark, data_dir)
    return signals.check_market_expectations(tables["observations"], tables.market)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices outside their IQR fences, which usually indicate a mismatched menu item."""
    return signals.find_price_outliers(Tables(spark, data_dir)["observations"])


def selector_fallback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often fee and ETA texts came from a fallback selector, to detect page redesigns."""
    return signals.count_selector_fallbacks(
        *Tables(spark, data_dir).read("captures", "visits")
    )


def request_pacing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a platform's pages were requested less than two seconds apart."""
    return signals.check_request_pacing(
        *Tables(spark, data_dir).read("captures", "visits")
    )
