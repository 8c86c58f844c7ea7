"""Address panel maintenance queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.panel import clusters, sampling
from offerlens.session import new_scratch_path
from offerlens.sources.stored import StoredTable
from offerlens.sources.tables import Tables


def stratified_address_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = 0.1,
    seed: int = 0,
    n_lists: int = 1,
) -> DataFrame:
    """Sample addresses by city and zone type, and write them as address lists for quick runs."""
    output = output or new_scratch_path(spark, "address-sample")
    addresses = Tables(spark, data_dir)["addresses"]
    weights_table = StoredTable(spark, f"{output}/weights")
    sample = weights_table.replace(sampling.stratified_sample(addresses, share, seed))
    sampling.write_panel(sample, addresses, f"{output}/address_list", n_lists)
    return sample


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster monitored addresses by transitively linking those at most 100 metres apart."""
    return clusters.cluster_addresses(Tables(spark, data_dir)["addresses"])
