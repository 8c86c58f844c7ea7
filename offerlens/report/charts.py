"""Aggregate tables for the report's price, fee and delivery-time charts.

Records are aggregated before labels are joined, so no join runs on the raw
observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.labels import format_minutes, format_percent, format_pesos
from offerlens.functions.measures import (
    DELIVERY_FEE,
    ETA,
    FREE_PCT,
    PRICE,
    SERVICE_FEE,
    TOTAL,
    aggregate_tallies,
)
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available
from offerlens.operators.series import RowNumber, Series
from offerlens.session import checkpoint_reliably

EMPTY_CELL = "N/D"
COLOUR_SCALE_MARGINS = (0.95, 1.05)


def price_by_product(
    observations: DataFrame, platforms: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean price per configured platform and product."""
    return (
        _aggregate_with_labels(observations, platforms, by, "product_name")
        .groupBy(*by, "platform_label", "product_name")
        .agg(
            PRICE.rounded(2).alias("avg_price"),
            format_pesos(PRICE.exact(2)).alias("price_label"),
        )
    )


def fee_by_zone_type(
    observations: DataFrame,
    platforms: DataFrame,
    zone_types: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the mean delivery fee per configured platform and known zone type."""
    avg_fee = DELIVERY_FEE.exact(2)
    return (
        _aggregate_with_labels(observations, platforms, by, "zone_type")
        .join(_select_zone_labels(zone_types), "zone_type")
        .groupBy(*by, "platform_label", "zone_type", "zone_label", "zone_ord")
        .agg(
            avg_fee.cast("double").alias("avg_fee"),
            format_pesos(avg_fee).alias("fee_label"),
        )
    )


def eta_by_city(
    observations: DataFrame,
    platforms: DataFrame,
    listed_cities: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the mean delivery ETA per configured platform and city."""
    return _build_city_chart(observations, platforms, listed_cities, by, _eta_metrics())


def free_delivery_by_city(
    observations: DataFrame,
    platforms: DataFrame,
    listed_cities: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the free delivery percentage per configured platform and city."""
    return _build_city_chart(
        observations, platforms, listed_cities, by, _free_delivery_metrics()
    )


def city_charts(
    observations: DataFrame,
    platforms: DataFrame,
    listed_cities: DataFrame,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return `eta_by_city` and `free_delivery_by_city` keyed by name, ranking cities only once."""
    eta_metrics = _eta_metrics()
    free_metrics = _free_delivery_metrics()
    combined_df = _build_city_chart(
        observations, platforms, listed_cities, by, eta_metrics | free_metrics
    )
    return {
        "eta_by_city": combined_df.drop(*free_metrics),
        "free_delivery_by_city": combined_df.drop(*eta_metrics),
    }


def total_cost_heatmap(
    observations: DataFrame,
    zone_types: DataFrame,
    market: Market = DEFAULT_MARKET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the focus product's mean total cost per zone type, pivoted by platform."""
    total_cols = {
        platform: f"{platform}_total" for platform in (market.own, *market.rivals)
    }
    pivoted_df = (
        _aggregate_focus_or_all(observations, market, by, "zone_type", "platform")
        .groupBy(*by, "zone_type")
        .agg(
            *(
                TOTAL.exact(2, F.col("platform") == p).alias(name)
                for p, name in total_cols.items()
            )
        )
        .dropna(how="all", subset=list(total_cols.values()))
        .join(_select_zone_labels(zone_types), "zone_type")
    )
    # Window partitions are small: each heatmap has one row per configured zone type.
    heatmap_window = Window.partitionBy(*by)
    row_totals = F.array(*total_cols.values())
    lower_factor, upper_factor = COLOUR_SCALE_MARGINS
    return pivoted_df.select(
        *by,
        "zone_type",
        "zone_label",
        "zone_ord",
        *(F.col(name).cast("double") for name in total_cols.values()),
        *(
            F.coalesce(format_pesos(name), F.lit(EMPTY_CELL)).alias(f"{platform}_text")
            for platform, name in total_cols.items()
        ),
        (F.min(F.array_min(row_totals)).over(heatmap_window) * lower_factor).alias(
            "scale_min"
        ),
        (F.max(F.array_max(row_totals)).over(heatmap_window) * upper_factor).alias(
            "scale_max"
        ),
    )


def fee_breakdown(
    observations: DataFrame,
    platforms: DataFrame,
    market: Market = DEFAULT_MARKET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the focus product's mean price, delivery fee and service fee per platform.

    The total sums the rounded components, so it equals the height of the stacked bar.
    """
    components = {
        "avg_price": PRICE,
        "avg_fee": DELIVERY_FEE,
        "avg_service_fee": SERVICE_FEE,
    }
    return (
        _aggregate_focus_or_all(observations, market, by, "platform")
        .groupBy(*by, "platform")
        .agg(*(measure.exact(2).alias(name) for name, measure in components.items()))
        .join(platforms, "platform", "left")
        .select(
            *by,
            "platform",
            "platform_label",
            *(F.col(name).cast("double") for name in components),
            sum(map(F.col, components)).cast("double").alias("stacked_total"),
        )
    )


def _eta_metrics() -> dict[str, Column]:
    avg_eta = ETA.exact(1)
    return {"avg_eta": avg_eta.cast("double"), "eta_label": format_minutes(avg_eta)}


def _free_delivery_metrics() -> dict[str, Column]:
    free_pct = FREE_PCT.exact(1)
    return {"free_pct": free_pct.cast("double"), "free_label": format_percent(free_pct)}


def _select_zone_labels(zone_types: DataFrame) -> DataFrame:
    return zone_types.select("zone_type", "zone_label", F.col("ord").alias("zone_ord"))


def _aggregate_with_labels(
    observations: DataFrame, platforms: DataFrame, by: Sequence[str], dimension_col: str
) -> DataFrame:
    """Pre-aggregate valid records by configured platform and non-null `dimension_col`."""
    aggregates_df = aggregate_tallies(
        filter_available(observations).dropna(subset=dimension_col),
        *by,
        "platform",
        dimension_col,
    )
    return aggregates_df.join(
        platforms.select("platform", "platform_label"), "platform"
    )


def _aggregate_focus_or_all(
    observations: DataFrame, market: Market, by: Sequence[str], *group_keys: str
) -> DataFrame:
    """Pre-aggregate the focus product by `group_keys`, or all products if it was never available.

    The fallback is decided on the small aggregated result, which avoids an extra scan.
    """
    aggregates_df = aggregate_tallies(
        filter_available(observations),
        *by,
        *group_keys,
        market.is_focus().alias("is_focus"),
    )
    aggregates_df = aggregates_df.withColumn(
        "has_focus", F.max("is_focus").over(Window.partitionBy(*by))
    )
    return aggregates_df.where(F.col("is_focus") == F.col("has_focus"))


def _build_city_chart(
    observations: DataFrame,
    platforms: DataFrame,
    listed_cities: DataFrame,
    by: Sequence[str],
    metrics: dict[str, Column],
) -> DataFrame:
    """Compute `metrics` per platform and city, ranking listed cities first and the rest by name."""
    cities_df = (
        _aggregate_with_labels(observations, platforms, by, "city")
        .repartition(*by, "city")
        .groupBy(*by, "city", "platform_label")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy(*by, "city")
        .agg(F.collect_list(F.struct("platform_label", *metrics)).alias("bars"))
        .join(listed_cities, "city", "left")
        .withColumn("is_unlisted", F.isnull("ord"))
    )
    city_series = Series.of(
        checkpoint_reliably(cities_df), by, ["is_unlisted", "ord", "city"]
    )
    return (
        city_series.with_columns(city_rank=RowNumber())
        .rows()
        .select(*by, "city", F.col("city_rank").cast("int"), F.inline("bars"))
        .select(*by, "platform_label", "city", "city_rank", *metrics)
    )
