"""Frequent itemset mining over weighted baskets, for many groups at once.

Spark ML's FPGrowth supports neither weights nor per-group thresholds. Weights matter here:
billions of rows reduce to far fewer distinct baskets, and all later steps run on those.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably


def find_frequent_itemsets(
    baskets: DataFrame, keys: Sequence[str], min_support: Decimal
) -> DataFrame:
    """Find itemsets of two or more items that meet `min_support` within their group.

    `baskets` has the `keys`, an array of distinct `items` and the `count` of such baskets. The
    result has the keys, the sorted `itemset`, its `count`, `support` and `lift`. Each iteration
    extends only the frequent itemsets, by one item (Agrawal and Srikant's Apriori principle).
    """
    baskets = checkpoint_reliably(baskets)
    item_supports = checkpoint_reliably(
        _find_frequent_items(baskets, keys, min_support)
    )
    frequent_items = F.filter(
        "items", lambda item: F.map_contains_key("supports", item)
    )
    candidates = checkpoint_reliably(
        skew_aware_join(baskets, item_supports, keys)
        .withColumn("rest", F.sort_array(frequent_items))
        .where(F.size("rest") >= 2)
        .groupBy(*keys, "n_baskets", "rest")
        .agg(F.sum("count").alias("count"), F.slice("rest", 1, 0).alias("itemset"))
    )
    candidates = _extend_itemsets(candidates)
    itemset_key = [*keys, "itemset"]
    levels = []
    while True:
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy(*itemset_key, "n_baskets").agg(
            F.sum("count").alias("count")
        )
        frequent = checkpoint_reliably(
            counts.where(F.col("count") >= F.col("n_baskets") * min_support)
        )
        levels.append(frequent.drop("n_baskets"))
        if frequent.isEmpty():
            break
        candidates = candidates.where(F.size("rest") > 0)
        candidates = checkpoint_reliably(
            skew_aware_join(
                candidates, frequent.select(*itemset_key), itemset_key, "left_semi"
            )
        )

    support = F.col("count") / F.col("n_baskets")
    expected_support = F.aggregate(
        "itemset", F.lit(1.0), lambda acc, item: acc * F.col("supports")[item]
    )
    return skew_aware_join(reduce(DataFrame.union, levels), item_supports, keys).select(
        *itemset_key,
        "count",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _find_frequent_items(
    baskets: DataFrame, keys: Sequence[str], min_support: Decimal
) -> DataFrame:
    """Return `n_baskets` and a `supports` map of the frequent items for each group.

    The map size is bounded by the mean basket size divided by `min_support`.
    """
    group_sizes = baskets.groupBy(*keys).agg(F.sum("count").alias("n_baskets"))
    supports = F.collect_list(F.struct("item", F.col("count") / F.col("n_baskets")))
    item_counts = (
        baskets.withColumn("item", F.explode("items"))
        .groupBy(*keys, "item")
        .agg(F.sum("count").alias("count"))
    )
    return (
        skew_aware_join(item_counts, group_sizes, keys)
        .where(F.col("count") >= F.col("n_baskets") * min_support)
        .groupBy(*keys, "n_baskets")
        .agg(F.map_from_entries(supports).alias("supports"))
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one extended itemset per item in `rest`, leaving only the later items in `rest`."""
    updates = {
        "itemset": F.array_append("itemset", F.col("item")),
        "rest": F.slice("rest", F.col("index") + 2, F.size("rest")),
    }
    exploded = candidates.select("*", F.posexplode("rest").alias("index", "item"))
    return exploded.withColumns(updates).drop("index", "item")
