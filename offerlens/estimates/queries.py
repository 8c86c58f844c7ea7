"""Entry points that run the sketch-based estimates on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.estimates import sketches
from offerlens.sources.tables import Tables


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses, offers and promotion texts per platform and week."""
    return sketches.estimate_coverage_counts(Tables(spark, data_dir)["observations"])


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total cost quantiles per platform and product."""
    return sketches.estimate_cost_quantiles(Tables(spark, data_dir)["observations"])


def approx_frequent_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each platform's most frequent promotion texts, ignoring long-tail coupon codes."""
    return sketches.find_frequent_promos(Tables(spark, data_dir)["observations"])
