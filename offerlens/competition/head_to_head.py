"""Like-for-like comparisons: the same product, at the same address, in the same run.

Each comparison has one offer per platform, so its key is not skewed even for hot addresses.
Collecting the offers in a single aggregation avoids a separate deduplication and self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.calendar import week_start_of
from offerlens.functions.money import MONEY, mean_amount, ratio, service_fee
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available
from offerlens.operators.skew import skew_aware_join

COMPARISON_KEY = ("run_id", "address_id", "product_id")


def group_competing_offers(
    observations: DataFrame, *columns: Column | str
) -> DataFrame:
    """Collect distinct `offers` (platform and `columns`) for comparisons with at least two."""
    offers = F.collect_set(F.struct("platform", *columns)).alias("offers")
    return (
        observations.groupBy(*COMPARISON_KEY).agg(offers).where(F.size("offers") >= 2)
    )


def build_own_rival_pairs(
    observations: DataFrame, market: Market, *columns: Column | str
) -> DataFrame:
    """Return one row per comparison key and rival, with `own` and `rival` offer structs."""
    own_offer = F.get(F.filter("offers", lambda offer: offer.platform == market.own), 0)
    return (
        group_competing_offers(observations, *columns)
        .select(
            *COMPARISON_KEY, own_offer.alias("own"), F.explode("offers").alias("rival")
        )
        .where(F.col("rival.platform") != F.col("own.platform"))
    )


def cheapest_platform_share(observations: DataFrame) -> DataFrame:
    """Return comparison counts, wins and mean gap to the lowest total per product and platform."""
    totals = F.col("offers.final_price_total")
    min_total = F.col("best")
    excess = F.col("final_price_total") - min_total
    is_tie = F.col("n_best") > 1
    return (
        group_competing_offers(
            filter_available(observations).dropna(subset="final_price_total"),
            "final_price_total",
        )
        .withColumn("best", F.array_min(totals))
        .withColumn(
            "n_best", F.size(totals) - F.size(F.array_remove(totals, min_total))
        )
        .select("product_id", "best", "n_best", F.inline("offers"))
        .groupBy("product_id", "platform")
        .agg(
            F.count("*").alias("n_contests"),
            F.count_if((excess == 0) & ~is_tie).alias("n_sole_wins"),
            F.count_if((excess == 0) & is_tie).alias("n_shared_wins"),
            mean_amount(excess).alias("avg_excess"),
        )
    )


def matched_price_index(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return 100 times the geometric mean own-to-rival price ratio per week, category and rival."""
    priced = filter_available(observations).where(F.col("price_product") > 0)
    week_start = week_start_of("observed_at").alias("week_start")
    own_price = F.col("own.price_product")
    rival_price = F.col("rival.price_product")
    return (
        build_own_rival_pairs(
            priced, market, "price_product", "product_category", week_start
        )
        .where(F.isnotnull("own.product_category"))
        .groupBy(
            "own.week_start",
            "own.product_category",
            F.col("rival.platform").alias("rival"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(own_price > rival_price).alias("n_dearer"),
            (100 * F.exp(F.avg(F.log(ratio(own_price, rival_price))))).alias(
                "price_index"
            ),
        )
    )


def fee_parity_subsidy(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the per-order cost of matching the low-cost rival's peak-hour fee by growth zone."""
    is_eligible = (
        market.is_own()
        & (F.col("zone_type") == market.growth_zone_type)
        & (market.daypart("observed_at") != "off_peak")
        & F.isnotnull("city")
        & F.isnotnull("zone")
    )
    offers = filter_available(observations).dropna(subset="delivery_fee")
    offers = offers.where(is_eligible | (F.col("platform") == market.cheap_rival))
    subsidy = F.greatest(
        F.col("own.delivery_fee") - F.col("rival.delivery_fee"), F.lit(0)
    )
    return (
        build_own_rival_pairs(offers, market, "delivery_fee", "city", "zone")
        .groupBy("own.city", "own.zone")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(subsidy > 0).alias("n_dearer"),
            mean_amount(subsidy).alias("avg_subsidy"),
            F.max(subsidy).try_cast(MONEY).alias("max_subsidy"),
        )
    )


def basket_costs(observations: DataFrame, platforms: DataFrame) -> DataFrame:
    """Compute each platform's order total for the products common to all platforms at a store.

    Collecting offers per store visit deduplicates them, and the set size is bounded by products
    times configured platforms. Later steps reuse that partitioning, so there is only one shuffle.
    """
    store_key = ["run_id", "address_id", "restaurant"]
    priced = filter_available(observations).where(F.col("price_product") > 0)
    rates = platforms.select("platform", "service_rate")
    offer = F.struct(
        "platform", "service_rate", "product_id", "price_product", "delivery_fee"
    )
    store_window = Window.partitionBy(*store_key)
    n_product_offers = F.count("*").over(Window.partitionBy(*store_key, "product_id"))
    subtotal = F.col("subtotal")
    order_total = (
        subtotal + F.col("delivery_fee") + service_fee(subtotal, F.col("service_rate"))
    )
    return (
        skew_aware_join(
            priced.dropna(subset=["delivery_fee", "restaurant"]), rates, ["platform"]
        )
        .groupBy(*store_key)
        .agg(F.collect_set(offer).alias("offers"))
        .withColumn("n_platforms", F.size(F.array_distinct("offers.platform")))
        .where(F.col("n_platforms") >= 2)
        .select(*store_key, "n_platforms", F.inline("offers"))
        .withColumn("is_shared", n_product_offers == F.col("n_platforms"))
        .where("is_shared")
        .groupBy(*store_key, "platform", "service_rate")
        .agg(
            F.count("*").alias("n_products"),
            F.sum("price_product").try_cast(MONEY).alias("subtotal"),
            F.max("delivery_fee").alias("delivery_fee"),
        )
        .withColumn("order_total", order_total.try_cast(MONEY))
        .withColumn("cost_rank", F.rank().over(store_window.orderBy("order_total")))
        .drop("service_rate")
    )
