"""Run-level checks: configuration validity and completeness against the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import matching_condition_names
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import RECORD_KEY
from offerlens.operators.skew import skew_aware_join
from offerlens.plans.work_lists import (
    distinct_entries,
    build_planned_cells,
    add_address_count,
)
from offerlens.session import checkpoint_reliably


def check_run_config(
    runs: DataFrame,
    addresses: DataFrame,
    products: DataFrame,
    market: Market = DEFAULT_MARKET,
    list_size_range: tuple[int, int] = (20, 50),
    min_products: int = 3,
) -> DataFrame:
    """Validate each run's address list size, known product count and coverage of required cities."""
    required_city = F.when(F.col("city").isin(*market.required_cities), F.col("city"))
    list_stats = addresses.groupBy("list_id").agg(
        F.count("*").alias("n_addresses"), F.collect_set(required_city).alias("cities")
    )
    requested_products = runs.withColumn(
        "product_id", F.explode_outer(distinct_entries("product_ids"))
    )
    product_counts = (
        skew_aware_join(
            requested_products,
            products.select("product_id", "pos"),
            ["product_id"],
            "left",
        )
        .groupBy("run_id", "list_id")
        .agg(F.count("pos").alias("n_products"))
    )
    cities = F.coalesce("cities", F.array())
    missing_cities = matching_condition_names(
        {c: ~F.array_contains(cities, c) for c in market.required_cities}
    )
    passed = (
        F.col("n_addresses").between(*list_size_range)
        & (F.col("n_products") >= min_products)
        & (F.size("missing_cities") == 0)
    )
    return (
        skew_aware_join(
            product_counts,
            checkpoint_reliably(list_stats),
            ["list_id"],
            "left",
            sized_by=runs,
        )
        .fillna({"n_addresses": 0})
        .select(
            "run_id",
            "list_id",
            "n_addresses",
            "n_products",
            missing_cities.alias("missing_cities"),
        )
        .withColumn("passed", passed)
    )


def check_row_counts(
    runs: DataFrame, addresses: DataFrame, observations: DataFrame
) -> DataFrame:
    """Check that the row count per normalised run and platform equals addresses times products."""
    expected_counts = add_address_count(runs.where("normalised"), addresses).select(
        "run_id",
        F.explode(distinct_entries("platform_keys")).alias("platform"),
        (F.col("n_addresses") * F.size(distinct_entries("product_ids"))).alias(
            "n_expected"
        ),
    )
    actual_counts = observations.groupBy("run_id", "platform").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("address_id", "product_id").alias("n_distinct"),
    )
    return (
        expected_counts.join(actual_counts, ["run_id", "platform"], "left")
        .fillna(0, ["n_rows", "n_distinct"])
        .withColumn("passed", F.col("n_rows") == F.col("n_expected"))
    )


def find_grid_differences(
    runs: DataFrame, addresses: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return record keys that were planned but not observed, or observed but not planned.

    A single aggregation over the union computes the symmetric difference and deduplicates keys.
    """
    planned = build_planned_cells(runs.where("normalised"), addresses).withColumn(
        "is_plan", F.lit(True)
    )
    observed = observations.select(*RECORD_KEY, F.lit(False).alias("is_plan"))
    mismatch_type = F.when(F.bool_and("is_plan"), "missing").when(
        ~F.bool_or("is_plan"), "unplanned"
    )
    cells = (
        planned.unionByName(observed)
        .groupBy(*RECORD_KEY)
        .agg(mismatch_type.alias("problem"))
    )
    return cells.dropna(subset="problem")
