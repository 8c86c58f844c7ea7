"""Platform comparisons for the executive briefing.

Unlike the report, the briefing includes every observed platform and computes gaps from rounded
metrics so that the numbers on a slide add up. `observations` may also be pre-aggregated tallies.
"""

from __future__ import annotations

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
    record_count,
    with_tallies,
)
from offerlens.functions.money import ratio
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available
from offerlens.report.findings import define_findings

FINDING_DIGITS = {"fee_gap": 2, "eta_gap": 1, "free_delivery": 1, "promo_intensity": 1}


def findings(observations: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Compute each finding's metric per in-scope platform, and our own platform's gap to it."""
    metrics = [
        F.struct(
            F.lit(name).alias("finding"),
            record_count(finding.scope).alias("n_records"),
            finding.measure.exact(FINDING_DIGITS[name], finding.scope).alias("figure"),
        )
        for name, finding in define_findings(market).items()
        if name in FINDING_DIGITS
    ]
    own_metric = F.coalesce(_own_platform_metric("figure", market, "finding"), F.lit(0))
    diff = own_metric - F.col("figure")
    gap = F.when(
        F.col("finding") == "fee_gap", ratio(diff, own_metric) * 100
    ).otherwise(diff)
    return (
        with_tallies(filter_available(observations))
        .groupBy("platform")
        .agg(F.array(*metrics).alias("figures"))
        .select("platform", F.inline("figures"))
        .where(F.col("n_records") > 0)
        .select(
            "finding", "platform", F.col("figure").cast("double"), gap.alias("own_gap")
        )
    )


def chart_series(
    observations: DataFrame, platforms: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """The bars of the three comparison charts: fee by zone type, ETA and free delivery by city."""
    zone_type = F.col("zone_type")
    city = F.col("city")
    urban_zone_type = F.when(zone_type.isin(*market.urban_zone_types), zone_type)
    charts = {
        "fee_by_zone": (urban_zone_type, DELIVERY_FEE.rounded(2)),
        "eta_by_city": (city, ETA.rounded(1)),
        "free_by_city": (city, FREE_PCT.rounded(1)),
    }
    bar_keys, metrics = [], []
    for name, (member, metric) in charts.items():
        bar_keys.append(F.struct(F.lit(name).alias("chart"), member.alias("member")))
        metrics.append(F.when(F.col("chart") == name, metric))
    return (
        aggregate_tallies(
            filter_available(observations), "platform", "city", "zone_type"
        )
        .select("*", F.inline(F.array(*bar_keys)))
        .dropna(subset="member")
        .groupBy("chart", "platform", "member")
        .agg(F.coalesce(*metrics).alias("figure"))
        .join(platforms, "platform", "left")
        .select("chart", "platform", "member", "platform_label", "figure")
    )


def build_chart_labels(
    series: DataFrame, zone_types: DataFrame, listed_cities: DataFrame
) -> DataFrame:
    """Build the legend, axis label, sort order and value label for each bar of `chart_series`.

    Members without a configured sort order have a null `member_ord` and are plotted last.
    """
    chart = F.col("chart")
    metric = F.col("figure").cast("decimal(20,2)")
    members = zone_types.select(
        F.lit(True).alias("is_zone"),
        F.col("zone_type").alias("member"),
        "ord",
        "zone_label",
    ).unionByName(
        listed_cities.select(
            F.lit(False).alias("is_zone"), F.col("city").alias("member"), "ord"
        ),
        allowMissingColumns=True,
    )
    value_label = (
        F.when(chart == "fee_by_zone", format_pesos(metric))
        .when(chart == "eta_by_city", format_minutes(metric))
        .otherwise(format_percent(metric, 0))
    )
    return (
        series.withColumn("is_zone", chart == "fee_by_zone")
        .join(members, ["is_zone", "member"], "left")
        .select(
            "chart",
            "platform",
            "member",
            F.coalesce("platform_label", "platform").alias("legend"),
            F.coalesce("zone_label", "member").alias("member_label"),
            F.col("ord").alias("member_ord"),
            value_label.alias("value_label"),
        )
    )


def cost_structure_gap(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Break down the focus product's cost per platform, with our total minus each platform's."""
    cost_measures = {
        "avg_price": PRICE,
        "avg_fee": DELIVERY_FEE,
        "avg_service_fee": SERVICE_FEE,
        "avg_total": TOTAL,
    }
    gap = _own_platform_metric("avg_total", market) - F.col("avg_total")
    return (
        with_tallies(filter_available(observations).where(market.is_focus()))
        .groupBy("platform")
        .agg(*(measure.exact(2).alias(name) for name, measure in cost_measures.items()))
        .select(
            "platform",
            *(F.col(name).cast("double") for name in cost_measures),
            gap.cast("double").alias("own_total_gap"),
        )
    )


def _own_platform_metric(
    metric_col: str, market: Market, *partition_cols: str
) -> Column:
    """Return our own platform's `metric_col` on every row; each window has one row per platform."""
    return F.max(F.when(market.is_own(), F.col(metric_col))).over(
        Window.partitionBy(*partition_cols)
    )
