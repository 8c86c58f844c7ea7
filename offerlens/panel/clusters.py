"""Detect locations that are monitored more than once under different address IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.proximity import cluster_by_distance
from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably


def cluster_addresses(addresses: DataFrame, radius_metres: float = 100) -> DataFrame:
    """Assign each address to a cluster by transitively linking addresses within the radius.

    An address with null, out-of-range or (0, 0) coordinates forms a singleton cluster.
    """
    lat, lng = F.col("lat"), F.col("lng")
    has_valid_coords = (
        lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))
    )
    clustered = cluster_by_distance(
        addresses.where(has_valid_coords), "address_id", radius_metres
    )
    members = checkpoint_reliably(
        addresses.join(clustered, "address_id", "left").select(
            "address_id",
            "list_id",
            F.coalesce("cluster", "address_id").alias("cluster_id"),
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_addresses"), F.count_distinct("list_id").alias("n_lists")
    )
    members_with_sizes = skew_aware_join(
        members, checkpoint_reliably(cluster_sizes), ["cluster_id"]
    )
    return members_with_sizes.select(
        "address_id", "cluster_id", "n_addresses", "n_lists"
    )
