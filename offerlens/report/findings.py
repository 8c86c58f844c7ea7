"""The five competitor findings, each measuring a gap between the own platform and a rival."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.measures import (
    DELIVERY_FEE,
    ETA,
    FREE_PCT,
    PRICE,
    PROMOS_PER_SESSION,
    Measure,
    with_tallies,
)
from offerlens.functions.money import percent_of
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, is_available

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


@dataclass(frozen=True)
class Finding:
    """A comparison of one measure against a rival, over the records matching `scope`.

    The gap is own minus rival, expressed as a percentage of the `percent_base` side if set.
    `wording` is a format string taking the own value, rival name, rival value and gap.
    """

    measure: Measure
    rival: str
    scope: Column
    wording: str
    percent_base: Literal["own", "rival"] | None = None

    def gap(self, own_value: Column, rival_value: Column) -> Column:
        """Return the gap between two values, or null if the percentage base is not positive."""
        if self.percent_base is None:
            return own_value - rival_value
        return percent_of(
            own_value - rival_value,
            own_value if self.percent_base == "own" else rival_value,
        )


def define_findings(market: Market) -> dict[str, Finding]:
    """Return the finding definitions keyed by name, in order of importance."""
    city = F.col("city")
    zone_type = F.col("zone_type")
    return {
        "fee_gap": Finding(
            DELIVERY_FEE,
            market.cheap_rival,
            zone_type == market.growth_zone_type,
            "Own fee $%.2f against %s $%.2f: a gap of %.1f%%",
            percent_base="own",
        ),
        "eta_gap": Finding(
            ETA,
            market.fast_rival,
            (city == market.premium_city) & (zone_type == market.premium_zone_type),
            "Own ETA %.1f min against %s %.1f min: a gap of %.1f min",
        ),
        "price_gap": Finding(
            PRICE,
            market.cheap_rival,
            F.col("product_category") == market.focus_category,
            "Own price $%.2f against %s $%.2f: a gap of %.1f%%",
            percent_base="rival",
        ),
        "free_delivery": Finding(
            FREE_PCT,
            market.cheap_rival,
            city == market.contested_city,
            "Own free delivery %.1f%% against %s %.1f%%: a gap of %.1f points",
        ),
        "promo_intensity": Finding(
            PROMOS_PER_SESSION,
            market.fast_rival,
            F.lit(True),
            "Own promotions per session %.2f against %s %.2f: a gap of %.2f",
        ),
    }


def competitor_findings(
    observations: DataFrame, market: Market = DEFAULT_MARKET, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all five findings in a single aggregation. Metrics with no data default to 0."""
    agg_exprs, finding_structs = [], []
    for rank, (name, finding) in enumerate(define_findings(market).items(), start=1):
        for side, platform in (("own", market.own), ("rival", finding.rival)):
            condition = is_available() & finding.scope & (F.col("platform") == platform)
            metric = F.coalesce(finding.measure.mean(condition), F.lit(0.0))
            agg_exprs.append(metric.alias(f"{name}_{side}"))
        own_value = F.col(f"{name}_own")
        rival_value = F.col(f"{name}_rival")
        gap = F.coalesce(finding.gap(own_value, rival_value), F.lit(0.0))
        data_point = F.format_string(
            finding.wording, own_value, F.lit(finding.rival), rival_value, gap
        )
        finding_structs.append(
            F.struct(
                F.lit(rank).alias("finding_rank"),
                F.lit(name).alias("finding"),
                F.lit(finding.rival).alias("rival"),
                own_value.alias("own_value"),
                rival_value.alias("rival_value"),
                gap.alias("gap"),
                data_point.alias("data_point"),
            )
        )
    return (
        with_tallies(observations)
        .groupBy(*by)
        .agg(*agg_exprs)
        .select(*by, F.inline(F.array(*finding_structs)))
    )


def compute_finding_confidence(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Test each finding for significance across addresses, with a 95% margin of error.

    The findings pool all records, so a heavily sampled address can dominate them. Here each address
    observed on both platforms contributes one equally weighted paired difference (own minus rival).
    """
    diff_exprs, finding_structs = [], []
    for name, finding in define_findings(market).items():
        own_mean, rival_mean = (
            finding.measure.mean(finding.scope & (F.col("platform") == platform))
            for platform in (market.own, finding.rival)
        )
        diff_exprs.append((own_mean - rival_mean).alias(name))
        margin = F.try_divide(Z_95 * F.stddev_samp(name), F.sqrt(F.count(name)))
        finding_structs.append(
            F.struct(
                F.lit(name).alias("finding"),
                F.lit(finding.rival).alias("rival"),
                F.count(name).alias("n_addresses"),
                F.avg(name).alias("mean_difference"),
                margin.alias("margin"),
                (F.abs(F.avg(name)) > margin).alias("is_significant"),
            )
        )
    address_diffs_df = (
        with_tallies(filter_available(observations))
        .groupBy("address_id")
        .agg(*diff_exprs)
    )
    return address_diffs_df.agg(F.array(*finding_structs).alias("findings")).select(
        F.inline("findings")
    )
