"""Row-level table for ad hoc analysis and custom charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.measures import ETA
from offerlens.observations import RECORD_KEY, filter_available
from offerlens.operators.skew import skew_aware_join


def enrich_observations(
    observations: DataFrame, platforms: DataFrame, zone_types: DataFrame
) -> DataFrame:
    """Return labels and derived metrics for each valid record. Unmatched keys get null labels."""
    df = filter_available(observations)
    df = skew_aware_join(
        df, platforms.select("platform", "platform_label"), ["platform"], "left"
    )
    df = skew_aware_join(
        df, zone_types.select("zone_type", "zone_label"), ["zone_type"], "left"
    )
    return df.select(
        *RECORD_KEY,
        "platform_label",
        F.coalesce("platform_label", "platform").alias("platform_display"),
        "zone_label",
        ETA.of_record().alias("eta_mid"),
        F.col("delivery_fee").eqNullSafe(0).alias("is_free"),
        F.array_size("discounts_active").alias("n_discounts"),
    )
