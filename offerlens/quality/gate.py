"""Data-quality gate: accept valid records and quarantine the rest with their failed rules."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import matching_condition_names
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, is_available
from offerlens.quality.fields import REQUIRED_COLUMNS
from offerlens.sources.stored import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PlausibleRanges:
    """Inclusive (min, max) bounds used to validate available records."""

    focus_price: tuple[int, int] = (70, 180)
    delivery_fee: tuple[int, int] = (0, 80)
    earliest_minutes: tuple[int, int] = (10, 70)

    def rules(self, market: Market) -> dict[str, Column]:
        """Return rule predicates by name: true if passed, false if failed, null if not applicable."""
        price = F.col("price_product")
        min_eta = F.col("estimated_delivery_min")
        return {
            "price_range": F.when(market.is_focus(), price.between(*self.focus_price)),
            "fee_range": F.col("delivery_fee").between(*self.delivery_fee),
            "eta_range": min_eta.between(*self.earliest_minutes),
            "eta_order": min_eta <= F.col("estimated_delivery_max"),
            "total_covers_price": F.col("final_price_total") >= price,
        }


DEFAULT_RANGES = PlausibleRanges()


def count_rule_failures(
    observations: DataFrame,
    market: Market = DEFAULT_MARKET,
    ranges: PlausibleRanges = DEFAULT_RANGES,
) -> DataFrame:
    """Count the available records that each rule applies to, and how many of them fail it."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count(predicate).alias("n_checked"),
            F.count_if(~predicate).alias("n_failed"),
        )
        for name, predicate in ranges.rules(market).items()
    ]
    return (
        filter_available(observations)
        .agg(F.array(*rule_counts).alias("rules"))
        .select(F.inline("rules"))
    )


def validate_and_quarantine(
    observations: DataFrame,
    output: str,
    market: Market = DEFAULT_MARKET,
    ranges: PlausibleRanges = DEFAULT_RANGES,
) -> DataFrame:
    """Write every record as accepted or quarantined, and return the full quarantined records.

    Both sets are `verdict` partitions of `<output>/checked`, written in a single pass so that an
    interruption cannot leave only one of them. Raises ValueError if a required column is missing.
    """
    required_cols = (*REQUIRED_COLUMNS["observations"], "price_product")
    missing_cols = [name for name in required_cols if name not in observations.columns]
    if missing_cols:
        raise ValueError(
            f"Observations lack required columns: {', '.join(missing_cols)}"
        )

    spark = observations.sparkSession
    failure_conditions = {
        name: is_available() & ~predicate
        for name, predicate in ranges.rules(market).items()
    }
    verdict = F.when(F.size("failed_rules") > 0, "quarantined").otherwise("accepted")
    checked = observations.withColumn(
        "failed_rules", matching_condition_names(failure_conditions)
    )
    stored = StoredTable(spark, f"{output}/checked").replace(
        checked.withColumn("verdict", verdict), partition_by=["verdict"]
    )
    quarantined = stored.where(F.col("verdict") == "quarantined").drop("verdict")

    failure_counts = count_rule_failures(quarantined, market, ranges).drop("n_checked")
    for rule, n_failed in (
        StoredTable(spark, f"{output}/failures").replace(failure_counts).collect()
    ):
        logger.log(
            logging.WARNING if n_failed else logging.INFO, "%d fail %s", n_failed, rule
        )
    return quarantined
