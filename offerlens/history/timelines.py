"""Time series analysis of individual offers.

A continuously scraped address produces series far too long for a single task, so these
functions use `Series` instead of plain window functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.calendar import seconds_between
from offerlens.functions.money import MONEY, mean_amount
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import (
    OFFER_KEY,
    RECORD_KEY,
    filter_known_availability,
    filter_available,
    is_available,
)
from offerlens.operators.series import PreviousValue, Series, collapse_to_intervals
from offerlens.operators.skew import HeavyKeys


def build_price_periods(observations: DataFrame) -> DataFrame:
    """Build each offer's SCD Type 2 price history. The current period has a null `valid_to`."""
    available_records = filter_available(observations).select(
        *RECORD_KEY, "observed_at", "price_product"
    )
    priced_records = available_records.dropna(subset="price_product")
    offer_series = Series.of_distinct(
        priced_records, OFFER_KEY, ["observed_at", "run_id"]
    )
    return collapse_to_intervals(offer_series, "price_product").select(
        *OFFER_KEY,
        F.col("stretch_no").alias("period_no"),
        "price_product",
        F.col("previous_value").alias("previous_price"),
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("n_rows").alias("n_records"),
    )


def unavailability_spells(observations: DataFrame) -> DataFrame:
    """Return intervals in which a store had no available offer at an address, with end times."""
    store_key = ["platform", "address_id", "restaurant"]
    availability_records = filter_known_availability(observations)
    checks = availability_records.groupBy(*store_key, "run_id").agg(
        F.min("observed_at").alias("checked_at"),
        F.bool_or(is_available()).alias("is_open"),
    )
    store_series = Series.of(
        checks,
        store_key,
        ["checked_at", "run_id"],
        HeavyKeys.of(availability_records, store_key),
    )
    return (
        collapse_to_intervals(store_series, "is_open")
        .where(~F.col("is_open"))
        .select(
            *store_key,
            # Open and closed intervals alternate, so halving the index numbers the closed ones.
            F.shiftright(F.col("stretch_no") + 1, 1).alias("spell_no"),
            F.col("first_at").alias("first_closed_at"),
            F.col("last_at").alias("last_closed_at"),
            F.col("n_rows").alias("n_checks"),
            F.col("next_at").alias("reopened_at"),
        )
    )


def rival_offers_as_of(
    observations: DataFrame,
    market: Market = DEFAULT_MARKET,
    max_age: timedelta = timedelta(days=14),
) -> DataFrame:
    """As-of join each own-platform offer to each configured rival's latest total within `max_age`.

    To avoid a range join, all platforms' offers are ordered in one timeline and each rival's
    latest offer is forward-filled. Rivals sort first when timestamps tie.
    """
    total = F.col("final_price_total")
    observed_at = F.col("observed_at")
    offers = filter_available(observations).where(
        total.isNotNull() & F.col("platform").isin(market.own, *market.rivals)
    )
    timelines = Series.of_distinct(
        offers.select(*RECORD_KEY, observed_at, total, market.is_own().alias("is_own")),
        ["address_id", "product_id"],
        ["observed_at", "is_own", "run_id", "platform"],
    )
    last_offers = _previous_value_by_platform(
        market.rivals, "offer", F.struct(observed_at, total)
    )
    matches = []
    for rival, last_offer in zip(market.rivals, map(F.col, last_offers)):
        recent_offer = F.when(
            last_offer.observed_at >= observed_at - F.lit(max_age), last_offer
        )
        matches.append(
            F.struct(F.lit(rival).alias("rival"), recent_offer.alias("match"))
        )
    rival_total = F.col("match.final_price_total")
    return (
        timelines.with_columns(**last_offers)
        .rows()
        .where("is_own")
        .select("*", F.inline(F.array(*matches)))
        .select(
            "run_id",
            "address_id",
            "product_id",
            "rival",
            observed_at,
            total.alias("own_total"),
            F.col("match.observed_at").alias("rival_observed_at"),
            rival_total.alias("rival_total"),
            (total - rival_total).try_cast(MONEY).alias("gap"),
        )
    )


def price_change_responses(
    observations: DataFrame,
    market: Market = DEFAULT_MARKET,
    max_lag: timedelta = timedelta(days=7),
) -> DataFrame:
    """Count the price changes that followed the `leader`'s, for each pair of configured platforms.

    A change follows if the leader's last change for the same product and address had the same
    direction and occurred at most `max_lag` earlier. Visit order within a run does not show who
    changed first, so the leader's changes in the same run are ignored.
    """
    platforms = (market.own, *market.rivals)
    platform = F.col("platform")
    price = F.col("price_product")
    observed_at = F.col("observed_at")
    priced_records = filter_available(observations).where(
        (price > 0) & platform.isin(*platforms)
    )
    timelines = Series.of_distinct(
        priced_records.select(*RECORD_KEY, observed_at, price),
        ["address_id", "product_id"],
        ["observed_at", "run_id", "platform"],
    )
    last_prices = _previous_value_by_platform(platforms, "price", price)
    previous_price_cases = [
        F.when(platform == name, F.col(col_name))
        for name, col_name in zip(platforms, last_prices)
    ]
    price_delta = price - F.coalesce(*previous_price_cases)
    direction = F.when(price_delta > 0, "rise").otherwise("cut").alias("direction")
    last_changes = _previous_value_by_platform(
        platforms, "change", F.struct(observed_at, "run_id", direction)
    )
    changes = (
        timelines.with_columns(**last_prices)
        .where(price_delta != 0)
        .with_columns(**last_changes)
    )
    # A platform changes a price at most once per run, so forward-filling two changes is enough.
    earlier_changes = {
        f"before_{col_name}": PreviousValue(F.when(platform == name, F.col(col_name)))
        for name, col_name in zip(platforms, last_changes)
    }
    changes = changes.with_columns(**earlier_changes)

    responses = []
    for leader, last_change, earlier_col_name in zip(
        platforms, map(F.col, last_changes), earlier_changes
    ):
        leader_change = F.when(
            last_change.run_id == F.col("run_id"), F.col(earlier_col_name)
        ).otherwise(last_change)
        follows_leader = leader_change.direction == F.col("direction")
        follows_leader &= leader_change.observed_at >= observed_at - F.lit(max_lag)
        lag_seconds = F.when(
            follows_leader, seconds_between(leader_change.observed_at, observed_at)
        )
        responses.append(
            F.struct(F.lit(leader).alias("leader"), lag_seconds.alias("lag"))
        )
    return (
        changes.rows()
        .withColumn("direction", direction)
        .select(platform, "direction", F.inline(F.array(*responses)))
        .where(platform != F.col("leader"))
        .groupBy(platform, "leader", "direction")
        .agg(
            F.count("*").alias("n_changes"),
            F.count("lag").alias("n_following"),
            (mean_amount("lag") / 3600).alias("avg_lag_hours"),
        )
    )


def _previous_value_by_platform(
    platforms: Sequence[str], name: str, value: Column
) -> dict[str, PreviousValue]:
    """Define one column per platform with `value` from that platform's latest preceding row."""
    return {
        f"last_{name}_{index}": PreviousValue(
            F.when(F.col("platform") == platform, value)
        )
        for index, platform in enumerate(platforms)
    }
