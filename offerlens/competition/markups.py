"""Platform price markups over in-store prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import percent_of
from offerlens.observations import filter_available, deduplicate_records
from offerlens.operators.quantiles import add_cumulative_counts, quartile
from offerlens.operators.skew import skew_aware_join


def markup_by_restaurant(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Return the mean and exact median markup over in-store prices per platform and restaurant."""
    price = F.col("price_product")
    store_price = F.col("reference_price_mxn")
    count = F.col("count")
    group_keys = ["platform", "restaurant"]
    catalog = products.where(store_price > 0).select(
        "product_id", "restaurant", store_price
    )
    histogram = (
        deduplicate_records(filter_available(observations).where(price > 0), price)
        .groupBy("platform", "product_id", price)
        .count()
    )
    markups = skew_aware_join(histogram, catalog, ["product_id"]).withColumn(
        "markup", percent_of(price - store_price, store_price)
    )
    return (
        add_cumulative_counts(
            markups, group_keys, ["markup", "product_id", "price_product"]
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("n_prices"),
            F.count_distinct("product_id").alias("n_products"),
            F.sum(F.when(price > store_price, count).otherwise(0)).alias("n_marked_up"),
            (F.sum(F.col("markup") * count) / F.sum(count)).alias("avg_markup_pct"),
            quartile("markup", 2).alias("median_markup_pct"),
        )
    )
