"""Compare our platform with its rivals by city, zone and address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.measures import (
    DELIVERY_FEE,
    ETA,
    FREE_PCT,
    TOTAL,
    aggregate_tallies,
    record_count,
    with_tallies,
)
from offerlens.functions.money import MONEY, rounded_ratio
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import (
    filter_known_availability,
    filter_available,
    is_available,
    deduplicate_records,
)
from offerlens.report.findings import define_findings

# Maps each finding to its gap column in the `market_gap_scan` output.
GAP_COLUMNS = {
    "fee_gap": "fee_gap_pct",
    "price_gap": "price_gap_pct",
    "eta_gap": "eta_gap",
    "free_delivery": "free_gap",
    "promo_intensity": "promo_gap",
}


def market_gap_scan(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the gap for each of the five findings per city, zone type and rival."""
    geo_keys = ["city", "zone_type"]
    findings = define_findings(market)
    metrics = F.struct(
        record_count().alias("n_records"),
        *(finding.measure.mean().alias(name) for name, finding in findings.items()),
    )
    own, rival = F.col("own"), F.col("figures")
    return (
        with_tallies(filter_available(observations).dropna(subset=geo_keys))
        .groupBy(*geo_keys, "platform")
        .agg(metrics.alias("figures"))
        .withColumn(
            "own",
            F.max(F.when(market.is_own(), rival)).over(Window.partitionBy(*geo_keys)),
        )
        .where(own.isNotNull() & ~market.is_own())
        .select(
            *geo_keys,
            F.col("platform").alias("rival"),
            own.n_records.alias("n_own"),
            rival.n_records.alias("n_rival"),
            *(
                findings[name].gap(own[name], rival[name]).alias(column)
                for name, column in GAP_COLUMNS.items()
            ),
        )
    )


def kpi_rollup(observations: DataFrame) -> DataFrame:
    """Compute KPIs per platform, city and zone, with subtotals.

    Records are pre-aggregated by address, so the rollup expands address rows, not raw records.
    A record with a null city or zone contributes only to the higher rollup levels.
    """
    levels = ["platform", "city", "zone"]
    geo_level = (
        F.when(F.grouping("city") == 1, "platform")
        .when(F.isnotnull("city") & (F.grouping("zone") == 1), "city")
        .when(F.isnotnull("city") & F.isnotnull("zone"), "zone")
    )
    kpis = (
        aggregate_tallies(filter_available(observations), *levels, "address_id")
        .groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(
            geo_level.alias("geo_level"),
            record_count().alias("n_records"),
            F.count_distinct("address_id").alias("n_addresses"),
            TOTAL.mean().alias("avg_total"),
            DELIVERY_FEE.mean().alias("avg_fee"),
            ETA.mean().alias("avg_eta"),
            FREE_PCT.mean().alias("free_pct"),
        )
    )
    return kpis.dropna(subset="geo_level").select(
        "geo_level", *kpis.drop("geo_level").columns
    )


def worst_zones_by_city(
    observations: DataFrame, market: Market = DEFAULT_MARKET, zones_per_city: int = 3
) -> DataFrame:
    """Return each city's zones where our focus product total most exceeds the cheapest rival's."""
    columns = ["city", "zone", "final_price_total"]
    offers = (
        filter_available(observations).where(market.is_focus()).dropna(subset=columns)
    )
    mean_total = rounded_ratio(F.sum("final_price_total"), F.count("*"), 2).cast(MONEY)
    own_total = F.col("own_total")
    rival_total = F.col("best.total")
    # Spark also applies the rank limit before the shuffle, so large cities do not cause skew.
    zone_rank = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("gap"), "zone")
    )
    return (
        deduplicate_records(offers, *columns)
        .groupBy("city", "zone", "platform")
        .agg(mean_total.alias("total"))
        .groupBy("city", "zone")
        .agg(
            F.max(F.when(market.is_own(), F.col("total"))).alias("own_total"),
            F.min(F.when(~market.is_own(), F.struct("total", "platform"))).alias(
                "best"
            ),
        )
        .withColumn("gap", (own_total - rival_total).try_cast(MONEY))
        .where(F.col("gap") > 0)
        .select(
            "city",
            zone_rank.alias("zone_rank"),
            "zone",
            own_total,
            F.col("best.platform").alias("best_rival"),
            rival_total.alias("rival_total"),
            "gap",
        )
        .where(F.col("zone_rank") <= zones_per_city)
    )


def find_coverage_gaps(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Find address-restaurant pairs available on a rival but always unavailable on our platform."""
    store_key = ["address_id", "restaurant"]
    is_own = market.is_own()
    rival_available = ~is_own & F.isnotnull("last_available")
    # Only our unavailable runs need a distinct count; other rows aggregate before the shuffle.
    unavailable_own_run_id = F.when(is_own & ~is_available(), F.col("run_id"))
    return (
        filter_known_availability(observations)
        .groupBy(*store_key, "platform")
        .agg(
            F.count_distinct(unavailable_own_run_id).alias("n_runs"),
            F.max(F.when(is_available(), F.col("observed_at"))).alias("last_available"),
        )
        .groupBy(*store_key)
        .agg(
            F.max(F.when(is_own & F.isnull("last_available"), F.col("n_runs"))).alias(
                "n_own_runs"
            ),
            F.sort_array(
                F.collect_list(F.when(rival_available, F.col("platform")))
            ).alias("rivals"),
            F.max(F.when(rival_available, F.col("last_available"))).alias(
                "last_rival_seen"
            ),
        )
        .dropna(subset=["n_own_runs", "last_rival_seen"])
    )
