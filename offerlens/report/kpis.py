"""Headline KPIs for the report.

Here and in the other report modules, `observations` may be raw or pre-aggregated, and `by`
lists grouping columns (such as run or folder) that produce a separate report per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.labels import format_fixed_point
from offerlens.functions.measures import (
    AVAILABILITY_PCT,
    DELIVERY_FEE,
    ETA,
    FREE_PCT,
    PRICE,
    with_tallies,
)
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import is_available
from offerlens.operators.skew import skew_aware_join

CARD_DIGITS = {"focus_price": 2, "avg_fee": 2, "avg_eta": 1, "free_pct": 1}
MISSING_VALUE_LABEL = "—"


def _exact_kpis(market: Market) -> dict[str, Column]:
    is_valid = is_available()
    return {
        "focus_price": PRICE.exact(2, is_valid & market.is_focus()),
        "avg_price": PRICE.exact(2, is_valid),
        "avg_fee": DELIVERY_FEE.exact(2, is_valid),
        "avg_eta": ETA.exact(1, is_valid),
        "free_pct": FREE_PCT.exact(1, is_valid),
        "availability_pct": AVAILABILITY_PCT.exact(1),
    }


def kpi_columns(market: Market = DEFAULT_MARKET) -> list[Column]:
    """Return the six KPI aggregates over tally columns. Only availability uses invalid records."""
    return [kpi.cast("double").alias(name) for name, kpi in _exact_kpis(market).items()]


def kpi_by_platform(
    observations: DataFrame, market: Market = DEFAULT_MARKET, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the six KPIs per platform in a single aggregation."""
    return with_tallies(observations).groupBy(*by, "platform").agg(*kpi_columns(market))


def kpi_long(observations: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Unpivot the six KPIs to one row per platform and KPI, dropping rows with nulls."""
    kpis_df = kpi_by_platform(observations, market)
    return kpis_df.unpivot("platform", None, "kpi", "kpi_value").dropna()


def build_kpi_cards(
    observations: DataFrame, platforms: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build four dashboard cards per configured platform, showing a dash for missing values."""
    kpi_exprs = _exact_kpis(market)
    kpis_df = (
        with_tallies(observations)
        .where(is_available())
        .groupBy("platform")
        .agg(*(kpi_exprs[name].alias(name) for name in CARD_DIGITS))
    )
    cards = [
        F.struct(
            F.lit(name).alias("kpi"),
            "platform_label",
            F.col(name).cast("double").alias("kpi_value"),
            F.coalesce(
                format_fixed_point(name, digits), F.lit(MISSING_VALUE_LABEL)
            ).alias("display_text"),
        )
        for name, digits in CARD_DIGITS.items()
    ]
    return platforms.join(kpis_df, "platform", "left").select(
        "platform", F.inline(F.array(*cards))
    )


def header(
    observations: DataFrame, platforms: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return record, address and city counts and platform labels. Requires raw observations."""
    counts_df = observations.groupBy(*by, "platform", "city", "address_id").agg(
        F.count("*").alias("n_records"), F.count_if(is_available()).alias("n_valid")
    )
    labelled_df = skew_aware_join(
        counts_df, platforms.select("platform", "platform_label"), ["platform"], "left"
    )
    label_struct = F.struct(
        F.coalesce("platform_label", "platform").alias("label"), "platform"
    )
    label_struct = F.when(F.isnotnull("platform"), label_struct)
    return labelled_df.groupBy(*by).agg(
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
        F.coalesce(F.sum("n_valid"), F.lit(0)).alias("n_valid"),
        F.count_distinct("address_id").alias("n_addresses"),
        F.count_distinct("city").alias("n_cities"),
        F.sort_array(F.collect_set(label_struct))["label"].alias("platform_labels"),
    )
