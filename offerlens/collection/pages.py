"""Extract the store, delivery fee, ETA and promotions from captured store pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import page_text
from offerlens.functions.money import ratio
from offerlens.functions.text import first_non_null
from offerlens.operators.skew import skew_aware_join

MAX_PROMOTIONS = 5


def has_search_results() -> Column:
    """Return whether the restaurant search had any results; never null."""
    return F.coalesce(F.array_size("card_texts") > 0, F.lit(False))


def with_eta(captures: DataFrame) -> DataFrame:
    """Add the page's `eta_text` and the lower and upper bounds parsed from it."""
    min_eta, max_eta = page_text.eta_bounds(F.col("minutes"))
    return (
        captures.withColumn("eta_text", first_non_null("eta_texts"))
        .withColumn("minutes", page_text.extract_eta_minutes(F.col("eta_text")))
        .withColumns(
            {"estimated_delivery_min": min_eta, "estimated_delivery_max": max_eta}
        )
        .drop("minutes")
    )


def with_promotions(captures: DataFrame) -> DataFrame:
    """Add the first `MAX_PROMOTIONS` distinct badges and the total distinct badge count."""
    badges = page_text.distinct_badges(F.col("promo_texts"))
    return captures.withColumns(
        {
            "discounts_active": F.slice(badges, 1, MAX_PROMOTIONS),
            "n_distinct": F.size(badges),
        }
    )


def with_platform(captures: DataFrame, visits: DataFrame, how: str) -> DataFrame:
    """Add the platform of each capture's visit. Relies on AQE to handle skew on `visit_id`."""
    return captures.join(
        visits.select("visit_id", "platform").distinct(), "visit_id", how
    )


def select_store_cards(captures: DataFrame) -> DataFrame:
    """Select the search result matching the restaurant name, falling back to the first result."""
    cards = F.col("card_texts")
    match_pos = F.col("named_pos")
    match_kind = (
        F.when(match_pos.isNotNull(), "name")
        .when(has_search_results(), "first")
        .otherwise("none")
    )
    card_pos = F.when(has_search_results(), F.coalesce(match_pos, F.lit(1)))
    with_match_pos = captures.withColumn(
        "named_pos", page_text.find_card_position(cards, F.col("restaurant"))
    )
    return with_match_pos.select(
        "capture_id",
        "restaurant",
        match_kind.alias("match_kind"),
        card_pos.alias("card_pos"),
        F.get(cards, card_pos - 1).alias("card_text"),
    )


def parse_delivery_fees(
    captures: DataFrame, visits: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Return each page's fee text and the delivery fee parsed with its platform's rule."""
    fee_texts = captures.select(
        "capture_id", "visit_id", first_non_null("fee_texts").alias("fee_text")
    )
    rules = platforms.select("platform", "fee_rule")
    fee = page_text.delivery_fee(F.col("fee_text"), F.col("fee_rule"))
    pages = skew_aware_join(
        with_platform(fee_texts, visits, "left"), rules, ["platform"], "left"
    )
    return pages.select("capture_id", "platform", "fee_text", fee.alias("delivery_fee"))


def fee_rule_effects(captures: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each platform's fee metrics under every parsing rule.

    Platforms are parsed with different rules, so part of a gap between them can come from the
    rules rather than the actual fees. This quantifies that effect.
    """
    fee_texts = captures.select(
        "visit_id", first_non_null("fee_texts").alias("fee_text")
    ).dropna()
    fees_by_rule = [
        F.struct(F.lit(rule).alias("fee_rule"), fee.alias("fee"))
        for rule, fee in page_text.parse_fee_by_rule(F.col("fee_text")).items()
    ]
    fee, count = F.col("fee"), F.col("count")
    n_parsed = F.sum(F.when(fee.isNotNull(), count).otherwise(0))
    return (
        with_platform(fee_texts, visits, "inner")
        .groupBy("platform", "fee_text")
        .count()
        .select("platform", "count", F.inline(F.array(*fees_by_rule)))
        .groupBy("platform", "fee_rule")
        .agg(
            F.sum(count).alias("n_pages"),
            n_parsed.alias("n_read"),
            F.sum(F.when(fee == 0, count).otherwise(0)).alias("n_free"),
            ratio(F.sum(fee * count), n_parsed).alias("avg_fee"),
        )
    )
