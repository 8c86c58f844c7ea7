"""Field-level checks: required columns, cost reconciliation and dimension drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import checkout_costs
from offerlens.observations import filter_available, deduplicate_records
from offerlens.operators.skew import skew_aware_join
from offerlens.sources.config_files import ADDRESS_LIST, PRODUCT_CATALOG

# The columns that each table must have.
REQUIRED_COLUMNS = {
    "observations": (
        "platform",
        "observed_at",
        "scrape_status",
        "address_id",
        "city",
        "zone",
        "zone_type",
        "product_id",
        "product_name",
        "product_category",
        "restaurant",
        "delivery_fee",
        "estimated_delivery_min",
        "estimated_delivery_max",
        "discounts_active",
        "restaurant_available",
        "final_price_total",
    ),
    "addresses": ADDRESS_LIST.required,
    "products": PRODUCT_CATALOG.required,
}

# Dimension attributes copied from the configuration into observations, by dimension key.
DENORMALISED_COLUMNS = {
    "product_id": ("product_name", "product_category", "restaurant"),
    "address_id": ("city", "zone", "zone_type", "full_address"),
}


def check_required_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the presence and null count of each required column in the given tables."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        def profile_column(name: str) -> Column:
            is_present = name in df.columns
            return F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(is_present).alias("is_present"),
                F.count("*").alias("n_rows"),
                (F.count("*") - (F.count(name) if is_present else 0)).alias("n_null"),
            )

        column_profiles = F.array(*map(profile_column, REQUIRED_COLUMNS[table_name]))
        return df.agg(column_profiles.alias("columns")).select(F.inline("columns"))

    return reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )


def find_cost_mismatches(observations: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return available records whose service fee or total does not match the cost formula."""
    expected_service_fee, expected_total = checkout_costs(
        F.col("price_product"), F.col("delivery_fee"), F.col("service_rate")
    )
    costs_match = expected_service_fee.eqNullSafe(F.col("service_fee"))
    costs_match &= expected_total.eqNullSafe(F.col("final_price_total"))
    rates = platforms.select("platform", "service_rate")
    # Deduplicate after filtering so that only the few mismatched rows are shuffled.
    return deduplicate_records(
        skew_aware_join(filter_available(observations), rates, ["platform"]).where(
            ~costs_match
        ),
        "service_fee",
        expected_service_fee.alias("expected_service_fee"),
        "final_price_total",
        expected_total.alias("expected_total"),
    )


def detect_dimension_drift(
    observations: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Report recorded dimension values that differ from the current ones, and when they were seen."""
    dimensions = {
        "product_id": products.withColumnRenamed("category", "product_category"),
        "address_id": addresses,
    }
    joined, comparisons = observations, []
    for key, fields in DENORMALISED_COLUMNS.items():
        current_values = dimensions[key].select(
            key, *(F.col(f).alias(f"current_{f}") for f in fields)
        )
        joined = skew_aware_join(
            joined, current_values, [key], "left", sized_by=observations
        )
        comparisons += [
            F.struct(
                F.lit(field).alias("field_name"),
                F.col(key).alias("entity_id"),
                F.col(field).alias("recorded_value"),
                F.col(f"current_{field}").alias("current_value"),
            )
            for field in fields
        ]
    drift_cols = ["field_name", "entity_id", "recorded_value", "current_value"]
    drifted = joined.select("*", F.inline(F.array(*comparisons))).where(
        ~F.col("recorded_value").eqNullSafe(F.col("current_value"))
    )
    return (
        deduplicate_records(drifted, *drift_cols, "observed_at")
        .groupBy(*drift_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
    )
