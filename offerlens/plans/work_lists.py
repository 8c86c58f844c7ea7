"""Expand a run's options (platforms, address list, limit, products) into work lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.series import RowNumber, Series
from offerlens.operators.skew import skew_aware_join, repartition_by_keys
from offerlens.session import checkpoint_reliably

# Runs are joined to addresses in blocks, so a run limited to a list's first address matches one
# block instead of the whole list, and a run over a large list is distributed across many tasks.
BLOCK_SIZE = 64


def distinct_entries(array_col: str) -> Column:
    """Return the distinct non-null elements of a run's platform or product array."""
    return F.array_distinct(F.array_compact(array_col))


def add_address_numbers(addresses: DataFrame) -> DataFrame:
    """Assign each address an `address_no`, its consecutive 1-based row number within its list."""
    positions = addresses.select("list_id", "pos", "address_id")
    address_series = Series.of(positions, ["list_id"], ["pos", "address_id"])
    return address_series.with_columns(address_no=RowNumber()).rows().drop("pos")


def add_address_count(runs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `n_addresses`, each run's planned address count. A limit of 0 or null means no limit."""
    list_sizes = addresses.groupBy("list_id").agg(F.count("*").alias("list_size"))
    limit = F.when(F.col("address_limit") > 0, F.col("address_limit"))
    return (
        skew_aware_join(runs, checkpoint_reliably(list_sizes), ["list_id"], "left")
        .withColumn("n_addresses", F.least(limit, F.coalesce("list_size", F.lit(0))))
        .drop("list_size")
    )


def build_planned_visits(
    runs: DataFrame, addresses: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per run, platform and planned address, with `extra_cols` from the run."""

    def get_block_index(address_no_col: str) -> Column:
        return F.floor((F.col(address_no_col) - 1) / BLOCK_SIZE)

    run_blocks = (
        add_address_count(runs, addresses)
        .where(F.col("n_addresses") > 0)
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), get_block_index("n_addresses")))
        )
    )
    address_blocks = checkpoint_reliably(
        add_address_numbers(addresses).withColumn(
            "block", get_block_index("address_no")
        )
    )
    platform = F.explode(distinct_entries("platform_keys")).alias("platform")
    return (
        skew_aware_join(
            repartition_by_keys(run_blocks, "run_id", "block"),
            address_blocks,
            ["list_id", "block"],
        )
        .where(F.col("address_no") <= F.col("n_addresses"))
        .select("run_id", platform, "address_id", *extra_cols)
    )


def build_planned_cells(runs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per expected record, keyed by run, platform, address and product."""
    product_id = F.explode(distinct_entries("product_ids")).alias("product_id")
    visits = build_planned_visits(runs, addresses, "product_ids")
    return visits.select("run_id", "platform", "address_id", product_id)


def group_products_by_restaurant(products: DataFrame, *by: str) -> DataFrame:
    """Collect each restaurant's products in catalog order and assign its visit order.

    A single store visit prices all of its products. Group size is bounded by the catalog size.
    """
    sorted_products = F.sort_array(F.collect_list(F.struct("pos", "product_id")))
    visit_order_window = Window.partitionBy(*by).orderBy(F.col("products")[0])
    return (
        products.groupBy(*by, "restaurant")
        .agg(sorted_products.alias("products"))
        .select(
            *by,
            "restaurant",
            F.row_number().over(visit_order_window).alias("visit_order"),
            F.col("products.product_id").alias("product_ids"),
        )
    )


def build_store_visits(
    runs: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per run, platform, address and restaurant, with the products to price."""
    runs = runs.withColumn("asked", distinct_entries("product_ids"))
    # Most runs request the same products, so resolve each distinct product list only once.
    # Attaching its stores to the run row up front avoids a join after expanding to visits.
    requested_products = (
        runs.select("asked").distinct().withColumn("product_id", F.explode("asked"))
    )
    matched_products = skew_aware_join(
        requested_products,
        products.select("product_id", "pos", "restaurant"),
        ["product_id"],
    )
    store_lists = checkpoint_reliably(
        group_products_by_restaurant(matched_products, "asked")
        .groupBy("asked")
        .agg(
            F.collect_list(F.struct("restaurant", "visit_order", "product_ids")).alias(
                "stores"
            )
        )
    )
    visits = build_planned_visits(
        skew_aware_join(runs, store_lists, ["asked"]), addresses, "stores"
    )
    return visits.select("run_id", "platform", "address_id", F.inline("stores"))


def full_run_sizes(
    addresses: DataFrame, products: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Compute each address list's expected record count for a run of all products and platforms."""
    list_stats = addresses.groupBy("list_id").agg(
        F.count("*").alias("n_addresses"),
        F.count_distinct("city").alias("n_cities"),
        F.lit(products.count()).cast("long").alias("n_products"),
        F.lit(platforms.count()).cast("long").alias("n_platforms"),
    )
    n_records = F.col("n_addresses") * F.col("n_products") * F.col("n_platforms")
    return list_stats.withColumn("n_records", n_records)


def remaining_visits(
    runs: DataFrame, addresses: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the planned visits of raw runs that have no successful attempt yet."""
    visit_keys = ["run_id", "platform", "address_id"]
    attempts = visits.groupBy(*visit_keys).agg(
        F.count_distinct("visit_id").alias("n_attempts"),
        F.max("visited_at").alias("last_attempt_at"),
        F.bool_or(F.col("site_loaded") & F.isnull("failure")).alias("is_done"),
    )
    return (
        build_planned_visits(runs.where(~F.col("normalised")), addresses)
        .join(attempts, visit_keys, "left")
        .fillna({"n_attempts": 0, "is_done": False})
        .where(~F.col("is_done"))
        .select(
            *visit_keys,
            F.when(F.col("n_attempts") == 0, "never_visited")
            .otherwise("failed")
            .alias("reason"),
            "n_attempts",
            "last_attempt_at",
        )
    )
