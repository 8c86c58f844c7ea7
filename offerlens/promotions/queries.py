"""Promotion analysis queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.promotions import classes, families, mix, patterns, savings
from offerlens.sources.tables import Tables


def classify_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's distinct promotion texts with their class and frequency."""
    return classes.build_promo_catalog(Tables(spark, data_dir)["observations"])


def promo_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotions per 100 sessions on each platform, using the report taxonomy."""
    return mix.promo_mix(
        Tables(spark, data_dir)["observations"], classes.REPORT_TAXONOMY
    )


def promo_mix_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotions per 100 sessions on each platform, using the shorter briefing taxonomy."""
    return mix.promo_mix(
        Tables(spark, data_dir)["observations"], classes.BRIEFING_TAXONOMY
    )


def promo_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion savings on the order total, per platform and week."""
    return savings.compute_promo_savings(Tables(spark, data_dir)["observations"])


def promo_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start and end dates of each promotion campaign, per platform and city."""
    return patterns.detect_campaigns(Tables(spark, data_dir)["observations"])


def promo_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of promotions that frequently co-occur on each platform."""
    return patterns.find_frequent_bundles(Tables(spark, data_dir)["observations"])


def discover_promo_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster promotion texts by offer to find types that are missing from the taxonomy."""
    return families.build_promo_families(Tables(spark, data_dir)["observations"])
