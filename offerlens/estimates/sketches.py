"""Approximate distinct counts, quantiles and frequent items from fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.calendar import week_start_of
from offerlens.observations import filter_available
from offerlens.promotions.classes import explode_promotions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Counters per top-k candidate; keeps the count error below a tenth of the frequency threshold.
COUNTERS_PER_FREQUENT_TEXT = 40


def estimate_coverage_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct addresses, offers and promotion texts per platform and week.

    Rows with a null `week_start` cover all weeks and are computed by merging the weekly sketches.
    """
    exploded_promos = F.posexplode_outer("discounts_active").alias("index", "text")
    is_first_entry = F.coalesce("index", F.lit(0)) == 0
    # Hash the inputs because HLL sketches ignore empty strings.
    sketch_inputs = {
        "n_addresses": F.when(is_first_entry, F.xxhash64("address_id")),
        "n_offers": F.when(is_first_entry, F.xxhash64("address_id", "product_id")),
        "n_promo_texts": F.when(F.isnotnull("text"), F.xxhash64("text")),
    }
    week_start = week_start_of("observed_at").alias("week_start")
    return (
        observations.select(
            "platform", week_start, "address_id", "product_id", exploded_promos
        )
        .withColumns(sketch_inputs)
        .groupBy("platform", "week_start")
        .agg(
            F.count_if(is_first_entry).alias("n_records"),
            *(
                F.hll_sketch_agg(name, HLL_PRECISION).alias(name)
                for name in sketch_inputs
            ),
        )
        .groupingSets(
            [["platform", "week_start"], ["platform"]], "platform", "week_start"
        )
        .agg(
            F.sum("n_records").alias("n_records"),
            *(
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from the HLL registers only, independent of input order.

    A sketch also maintains a running estimate that depends on insertion order. Merging the
    sketch with itself discards that estimate.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_cost_quantiles(observations: DataFrame) -> DataFrame:
    """Return the exact range and approximate quantiles of total cost per platform and product."""
    total = F.col("final_price_total")
    estimates = F.percentile_approx(
        total.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_available(observations)
        .where(total.isNotNull())
        .groupBy("platform", "product_id")
        .agg(
            F.count("*").alias("n_totals"),
            F.min(total).alias("min_total"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(total).alias("max_total"),
        )
    )


def find_frequent_promos(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find promotion texts that account for at least `min_share` of a platform's entries.

    Texts below half that share are never returned; those in between may be. The sketch drops
    long-tail coupon codes before the shuffle.
    """
    share_threshold = 0.75 * min_share
    n_candidates = math.ceil(1 / share_threshold)
    n_counters = n_candidates * COUNTERS_PER_FREQUENT_TEXT
    top_k = F.call_function(
        "approx_top_k", "promo_text", F.lit(n_candidates), F.lit(n_counters)
    )
    return (
        explode_promotions(observations, "platform")
        .groupBy("platform")
        .agg(top_k.alias("top"), F.count("*").alias("n_entries"))
        .select(
            "platform", F.inline("top").alias("promo_text", "n_estimate"), "n_entries"
        )
        .where(F.col("n_estimate") >= F.col("n_entries") * share_threshold)
    )
