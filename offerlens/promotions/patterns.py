"""Detect promotion campaigns and frequently co-occurring promotions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.calendar import day_of
from offerlens.functions.text import strip
from offerlens.observations import filter_available
from offerlens.operators.itemsets import find_frequent_itemsets


def distinct_promotions() -> Column:
    """Return a record's stripped, deduplicated, non-blank promotions as a non-null array."""
    stripped = F.transform(F.coalesce("discounts_active", F.array()), strip)
    return F.array_distinct(F.filter(stripped, lambda text: text != ""))


def detect_campaigns(observations: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionise promotions into campaigns per platform and city, split at gaps over `max_gap_days`.

    Both windows run over daily aggregates, so partition size is bounded by the date range.
    """
    keys = ["platform", "city", "promo_text"]
    day = F.col("day")
    prev_seen_day = F.col("seen_before")
    promo_records = filter_available(observations).where(
        F.array_size("discounts_active") > 0
    )
    promo_lists = _count_promo_lists(
        promo_records.dropna(subset="city"), "city", day_of("observed_at").alias("day")
    )
    occurrences = promo_lists.withColumn("promo_text", F.explode(distinct_promotions()))

    # The previous date a promotion was seen at an address is enough to count that address once
    # per campaign, so addresses can be aggregated before campaign boundaries are known.
    address_window = Window.partitionBy(*keys, "address_id").orderBy(day)
    daily_counts = (
        occurrences.groupBy(*keys, "address_id", day)
        .agg(F.sum("count").alias("count"))
        .withColumn("seen_before", F.lag(day).over(address_window))
        .groupBy(*keys, day, prev_seen_day)
        .agg(F.sum("count").alias("n_sightings"), F.count("*").alias("n_addresses"))
    )
    city_window = Window.partitionBy(*keys).orderBy(day)
    gap_days = F.coalesce(
        F.datediff(day, F.lag(day).over(city_window)), F.lit(max_gap_days + 1)
    )
    first_date = F.max(F.when(F.col("pause") > max_gap_days, day)).over(city_window)
    is_new_address = prev_seen_day.isNull() | (prev_seen_day < F.col("first_date"))
    return (
        daily_counts.withColumn("pause", gap_days)
        .withColumn("first_date", first_date)
        .groupBy(*keys, "first_date")
        .agg(
            F.max(day).alias("last_date"),
            F.count_if(F.col("pause") > 0).alias("n_days_seen"),
            F.sum("n_sightings").alias("n_sightings"),
            F.sum(F.when(is_new_address, F.col("n_addresses"))).alias("n_addresses"),
        )
    )


def find_frequent_bundles(
    observations: DataFrame, min_support: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find sets of promotions that co-occur in at least `min_support` of a platform's records."""
    baskets = (
        _count_promo_lists(filter_available(observations))
        .groupBy("platform", "discounts_active")
        .agg(F.sum("count").alias("count"))
        .select("platform", distinct_promotions().alias("items"), "count")
    )
    itemsets = find_frequent_itemsets(baskets, ["platform"], min_support)
    return itemsets.withColumnsRenamed({"itemset": "promo_texts", "count": "n_rows"})


def _count_promo_lists(observations: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count distinct records per run, platform, address, `group_cols` and promotion list.

    All products in a store share one list. Counting distinct products, bounded by the catalog
    size, deduplicates the records and shuffles each list only once.
    """
    visit_keys = ["run_id", "platform", "address_id"]
    n_products = F.size(F.collect_set("product_id")).alias("count")
    return observations.groupBy(*visit_keys, *group_cols, "discounts_active").agg(
        n_products
    )
