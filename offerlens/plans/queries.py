"""Run planning queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans import work_lists
from offerlens.session import new_scratch_path
from offerlens.sources.stored import StoredTable
from offerlens.sources.tables import Tables


def plan_store_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's work list, with one store visit per platform, address and restaurant."""
    return work_lists.build_store_visits(
        *Tables(spark, data_dir).read("runs", "addresses", "products")
    )


def full_run_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses, cities and expected full-run records for each address list."""
    inputs = Tables(spark, data_dir).read("addresses", "products", "platforms")
    return work_lists.full_run_sizes(*inputs)


def resume_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the remaining visits needed to resume interrupted raw runs."""
    output = output or new_scratch_path(spark, "resume")
    inputs = Tables(spark, data_dir).read("runs", "addresses", "visits")
    remaining = work_lists.remaining_visits(*inputs)
    return StoredTable(spark, f"{output}/remaining_visits").replace(remaining)
