"""Promotion mix: the frequency of each promotion class on each platform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.money import rounded_ratio
from offerlens.functions.text import has_content
from offerlens.observations import filter_available
from offerlens.promotions.classes import REPORT_TAXONOMY, Taxonomy


def promo_mix(
    observations: DataFrame,
    taxonomy: Taxonomy = REPORT_TAXONOMY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute promotions per 100 sessions (available records) by platform and class.

    Promotions and sessions are counted in one scan: each session is counted at its first exploded
    row, or at the null row emitted for an empty list. Texts are aggregated before classification.
    """
    exploded_promos = F.posexplode_outer("discounts_active").alias("index", "text")
    is_first_entry = F.coalesce("index", F.lit(0)) == 0
    promo_class = F.when(has_content("text"), taxonomy.classify("text"))
    class_counts = (
        filter_available(observations)
        .select(*by, "platform", exploded_promos)
        .groupBy(*by, "platform", "text")
        .agg(
            F.count("*").alias("n_promos"),
            F.count_if(is_first_entry).alias("n_sessions"),
        )
        .groupBy(*by, "platform", promo_class.alias("promo_class"))
        .agg(
            F.sum("n_promos").alias("n_promos"), F.sum("n_sessions").alias("n_sessions")
        )
    )

    # After aggregation, each chart partition has only one row per platform and class.
    chart_window = Window.partitionBy(*by)
    n_sessions = F.sum("n_sessions").over(Window.partitionBy(*by, "platform"))
    return (
        class_counts.withColumn(
            "pct", rounded_ratio(F.col("n_promos") * 100, n_sessions, 1)
        )
        .dropna(subset="promo_class")
        .withColumn(
            "class_pct", F.sum("pct").over(Window.partitionBy(*by, "promo_class"))
        )
        .select(
            *by,
            "platform",
            "promo_class",
            "n_promos",
            F.col("pct").cast("double"),
            F.dense_rank()
            .over(chart_window.orderBy("class_pct", "promo_class"))
            .alias("class_rank"),
            (F.max("pct").over(chart_window) * taxonomy.axis_headroom).alias(
                "axis_max"
            ),
        )
    )
