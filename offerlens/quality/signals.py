"""Data quality checks for collection problems that record-level validation cannot detect."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.collection.pages import has_search_results, with_platform
from offerlens.functions.calendar import day_of, seconds_between
from offerlens.functions.measures import DELIVERY_FEE, record_count, with_tallies
from offerlens.functions.money import ratio
from offerlens.functions.text import first_non_null
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, is_available, deduplicate_records
from offerlens.operators.quantiles import add_cumulative_counts, quartile
from offerlens.operators.series import PreviousValue, Series
from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably

IQR_MULTIPLIER = Decimal("1.5")


def check_market_expectations(
    observations: DataFrame,
    market: Market = DEFAULT_MARKET,
    min_rival_free_rate: float = 0.4,
    max_own_free_rate: float = 0.3,
) -> DataFrame:
    """Validate the focus product's observations against three market expectations.

    In the contested city, the free delivery rate should be high for the cheap rival and low for
    the own platform. In suburban zones, the cheap rival should have the lower mean delivery fee.
    `passed` is null when a check has no data.
    """
    is_own = market.is_own()
    is_rival = F.col("platform") == market.cheap_rival
    is_suburban = is_available() & F.col("zone_type").isin(*market.suburban_zone_types)

    def free_delivery_rate(platform_filter: Column) -> Column:
        in_city = platform_filter & (F.col("city") == market.contested_city)
        is_free = is_available() & (F.col("delivery_fee") == 0)
        return ratio(record_count(in_city & is_free), record_count(in_city))

    def build_check(
        name: str, measured: Column, threshold: Column | float, passed: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            measured.alias("measured"),
            F.lit(threshold).alias("threshold"),
            passed.alias("passed"),
        )

    rival_rate = free_delivery_rate(is_rival)
    own_rate = free_delivery_rate(is_own)
    rival_total, rival_count = DELIVERY_FEE.parts(is_rival & is_suburban)
    own_total, own_count = DELIVERY_FEE.parts(is_own & is_suburban)
    checks = F.array(
        build_check(
            "rival_free_rate",
            rival_rate,
            min_rival_free_rate,
            rival_rate > min_rival_free_rate,
        ),
        build_check(
            "own_free_rate", own_rate, max_own_free_rate, own_rate < max_own_free_rate
        ),
        build_check(
            "suburban_fee_order",
            ratio(rival_total, rival_count),
            ratio(own_total, own_count),
            rival_total * own_count < own_total * rival_count,
        ),
    )
    focus_df = with_tallies(observations.where(market.is_focus()))
    return focus_df.agg(checks.alias("checks")).select(F.inline("checks"))


def find_price_outliers(observations: DataFrame) -> DataFrame:
    """Return the prices outside the IQR fences for their platform and product."""
    group_keys = ["platform", "product_id"]
    price_col = "price_product"
    priced_df = filter_available(observations).dropna(subset=price_col)
    histogram_df = (
        deduplicate_records(priced_df, price_col)
        .groupBy(*group_keys, price_col)
        .count()
    )
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    fences_df = (
        add_cumulative_counts(histogram_df, group_keys, [price_col])
        .groupBy(*group_keys)
        .agg(quartile(price_col, 1).alias("q1"), quartile(price_col, 3).alias("q3"))
        .select(
            *group_keys,
            (F.col("q1") - margin).alias("low"),
            (F.col("q3") + margin).alias("high"),
        )
    )
    low, high = F.col("low"), F.col("high")
    return deduplicate_records(
        skew_aware_join(priced_df, checkpoint_reliably(fences_df), group_keys).where(
            ~F.col(price_col).between(low, high)
        ),
        price_col,
        low.cast("double").alias("low_fence"),
        high.cast("double").alias("high_fence"),
    )


def count_selector_fallbacks(captures: DataFrame, visits: DataFrame) -> DataFrame:
    """Count pages with a primary, fallback or no selector match, per platform, day and field."""

    def build_selector_status(field_name: str, candidates_col: str) -> Column:
        return F.struct(
            F.lit(field_name).alias("field_name"),
            F.get(candidates_col, 0).isNotNull().alias("is_primary"),
            first_non_null(candidates_col).isNull().alias("is_absent"),
        )

    pages_df = captures.where(has_search_results()).select(
        "visit_id",
        day_of("captured_at").alias("capture_date"),
        F.array(
            build_selector_status("fee", "fee_texts"),
            build_selector_status("eta", "eta_texts"),
        ).alias("readings"),
    )
    is_primary = F.col("is_primary")
    is_absent = F.col("is_absent")
    return (
        with_platform(pages_df, visits, "inner")
        .select("platform", "capture_date", F.inline("readings"))
        .groupBy("platform", "capture_date", "field_name")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(is_primary).alias("n_primary"),
            F.count_if(~is_primary & ~is_absent).alias("n_fallback"),
            F.count_if(is_absent).alias("n_absent"),
        )
    )


def check_request_pacing(
    captures: DataFrame, visits: DataFrame, min_gap_seconds: int = 2
) -> DataFrame:
    """Count requests less than `min_gap_seconds` after the previous one, per platform and day.

    Gaps are measured across all runs. Each run is rate-limited independently, but a site sees
    their combined traffic and may block them.
    """
    pages_df = with_platform(
        captures.select("capture_id", "visit_id", "captured_at"), visits, "inner"
    )
    captured_at = F.col("captured_at")
    gap_seconds = seconds_between(F.col("previous_at"), captured_at)
    return (
        Series.of(
            checkpoint_reliably(pages_df), ["platform"], ["captured_at", "capture_id"]
        )
        .with_columns(previous_at=PreviousValue(captured_at))
        .rows()
        .groupBy("platform", day_of("captured_at").alias("capture_date"))
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(gap_seconds < min_gap_seconds).alias("n_too_soon"),
            F.min(gap_seconds).cast("double").alias("min_gap_seconds"),
        )
    )
