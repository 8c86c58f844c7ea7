"""Entry points that run the rival comparison queries on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.competition import conversion, geography, head_to_head, markups
from offerlens.sources.tables import Tables


def cheapest_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each platform has the lowest total for the same product, address and run."""
    return head_to_head.cheapest_platform_share(Tables(spark, data_dir)["observations"])


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per rival, using matched offers to avoid coverage bias."""
    tables = Tables(spark, data_dir)
    return head_to_head.matched_price_index(tables["observations"], tables.market)


def markup_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's markup over in-store prices by restaurant chain."""
    return markups.markup_by_restaurant(
        *Tables(spark, data_dir).read("observations", "products")
    )


def basket_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and rank the same multi-product order on each platform, with a single delivery fee."""
    return head_to_head.basket_costs(
        *Tables(spark, data_dir).read("observations", "platforms")
    )


def fee_parity_subsidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of matching the low-cost rival's peak-hour delivery fee by growth zone."""
    tables = Tables(spark, data_dir)
    return head_to_head.fee_parity_subsidy(tables["observations"], tables.market)


def market_gap_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap for each of the five findings per city, zone type and rival."""
    tables = Tables(spark, data_dir)
    return geography.market_gap_scan(tables["observations"], tables.market)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI drill-down table by platform, city and zone, with subtotals."""
    return geography.kpi_rollup(Tables(spark, data_dir)["observations"])


def worst_zones_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three zones by our focus product premium over the cheapest rival."""
    tables = Tables(spark, data_dir)
    return geography.worst_zones_by_city(tables["observations"], tables.market)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address-restaurant pairs available on a rival but always unavailable on our platform."""
    tables = Tables(spark, data_dir)
    return geography.find_coverage_gaps(tables["observations"], tables.market)


def conversion_by_fee_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute our conversion rate by the daily delivery fee gap to rivals."""
    tables = Tables(spark, data_dir)
    observations, funnel_days = tables.read("observations", "funnel_days")
    return conversion.conversion_by_fee_gap(observations, funnel_days, tables.market)


def free_delivery_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the orders that free delivery would bring and the fees given up for each."""
    tables = Tables(spark, data_dir)
    inputs = tables.read("observations", "funnel_days", "addresses")
    return conversion.free_delivery_payoff(*inputs, tables.market)
