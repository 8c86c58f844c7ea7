"""Address coverage and overall platform metrics for the executive briefing.

`observations` may also be pre-aggregated tallies, except in `focus_price_distribution`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.measures import (
    AVAILABILITY_PCT,
    DELIVERY_FEE,
    ETA,
    FREE_PCT,
    PRICE,
    PROMOS_PER_SESSION,
    SERVICE_FEE,
    record_count,
    with_tallies,
)
from offerlens.functions.money import ratio
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, is_available
from offerlens.operators.quantiles import add_cumulative_counts, quartile
from offerlens.operators.series import SeriesAggregate, RowNumber, Series
from offerlens.session import checkpoint_reliably


def address_coverage(addresses: DataFrame, zone_types: DataFrame) -> DataFrame:
    """Count monitored addresses per city and per zone type, ranked by descending count."""
    counts = (
        addresses.unpivot([], ["city", "zone_type"], "dimension", "member")
        .dropna()
        .groupBy("dimension", "member")
        .agg(F.count("*").alias("n_addresses"), (-F.count("*")).alias("largest_first"))
    )
    ranking = Series.of(
        checkpoint_reliably(counts), ["dimension"], ["largest_first", "member"]
    )
    labels = zone_types.select(
        F.lit("zone_type").alias("dimension"),
        F.col("zone_type").alias("member"),
        "zone_label",
    )
    return (
        ranking.with_columns(member_rank=RowNumber())
        .rows()
        .join(labels, ["dimension", "member"], "left")
        .select(
            "dimension",
            "member",
            F.coalesce("zone_label", "member").alias("member_label"),
            "n_addresses",
            F.col("member_rank").cast("int"),
        )
    )


def platform_summary(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Per platform: priced records, focus price, both fees, ETA and free delivery."""
    _, n_priced = PRICE.parts()
    return (
        with_tallies(filter_available(observations))
        .groupBy("platform")
        .agg(
            n_priced.alias("n_priced"),
            *_cost_columns(market),
            ETA.rounded(2).alias("avg_eta"),
            FREE_PCT.rounded(2).alias("free_pct"),
        )
    )


def executive_summary(
    observations: DataFrame, platforms: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the closing slide's six metrics for every configured platform, observed or not."""
    metrics = (
        with_tallies(filter_available(observations))
        .groupBy("platform")
        .agg(
            *_cost_columns(market),
            ETA.rounded(0).alias("avg_eta"),
            FREE_PCT.rounded(0).alias("free_pct"),
            PROMOS_PER_SESSION.rounded(1).alias("promos_per_session"),
        )
    )
    return platforms.select("platform", "platform_label").join(
        metrics, "platform", "left"
    )


def focus_price_distribution(
    observations: DataFrame, platforms: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute exact box plot statistics for the focus product's price per configured platform."""
    price = F.col("price_product")
    count = F.col("count")
    histogram = (
        filter_available(observations)
        .where(market.is_focus() & price.isNotNull())
        .groupBy("platform", price)
        .count()
        .join(platforms, "platform", "left_semi")
    )
    cumulative_histogram = add_cumulative_counts(
        histogram,
        ["platform"],
        ["price_product"],
        price_sum=SeriesAggregate(F.sum, price * count),
    )
    mean = ratio(F.col("price_sum"), F.col("n_values"))
    return cumulative_histogram.groupBy("platform").agg(
        F.sum(count).alias("n_prices"),
        F.min(price).alias("min_price"),
        quartile("price_product", 1).cast("double").alias("q1_price"),
        quartile("price_product", 2).cast("double").alias("median_price"),
        quartile("price_product", 3).cast("double").alias("q3_price"),
        F.max(price).alias("max_price"),
        F.max(mean).alias("avg_price"),
        F.sqrt(F.sum(count * (price - mean) ** 2) / F.sum(count)).alias("sd_price"),
    )


def availability_by_city(observations: DataFrame) -> DataFrame:
    """Compute the restaurant availability rate per platform and city, over all records."""
    return (
        with_tallies(observations.dropna(subset="city"))
        .groupBy("platform", "city")
        .agg(
            record_count().alias("n_records"),
            record_count(is_available()).alias("n_available"),
            AVAILABILITY_PCT.mean().alias("availability_pct"),
        )
    )


def _cost_columns(market: Market) -> list[Column]:
    return [
        PRICE.rounded(2, market.is_focus()).alias("focus_price"),
        DELIVERY_FEE.rounded(2).alias("avg_fee"),
        SERVICE_FEE.rounded(2).alias("avg_service_fee"),
    ]
