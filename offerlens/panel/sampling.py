"""Stratified sampling of the address panel, covering every city and zone type."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.series import SeriesAggregate, RowNumber, Series
from offerlens.sources.config_files import write_address_lists

STRATUM_COLUMNS = ["city", "zone_type"]


def stratified_sample(
    addresses: DataFrame, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample `share` of each (city, zone type) stratum, rounded up, with weights summing to its size.

    Addresses are ranked by a seeded hash of their ID, so the sample is deterministic regardless
    of row order, partitioning and task retries.
    """
    if not 0 < share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {share}")
    sort_hash = F.xxhash64(F.lit(seed).cast("long"), "address_id").alias("lot")
    candidates = addresses.dropna(subset=STRATUM_COLUMNS).select(
        "address_id", *STRATUM_COLUMNS, sort_hash
    )
    sample_size = F.ceil(F.col("n_stratum") * Decimal(str(share))).cast("long")
    return (
        Series.of(candidates, STRATUM_COLUMNS, ["lot", "address_id"])
        .with_columns(place=RowNumber(), n_stratum=SeriesAggregate(F.sum, F.lit(1)))
        .rows()
        .where(F.col("place") <= sample_size)
        .select(
            "address_id",
            *STRATUM_COLUMNS,
            "n_stratum",
            (F.col("n_stratum") / sample_size).alias("weight"),
        )
    )


def write_panel(
    sample: DataFrame, addresses: DataFrame, path: str, n_lists: int = 1
) -> str:
    """Write the sampled addresses as `n_lists` address lists, one per run."""
    if n_lists < 1:
        raise ValueError(f"There must be at least one list, not {n_lists}")
    list_id = F.pmod(F.xxhash64("address_id"), F.lit(n_lists)) + 1
    panel = addresses.join(sample, "address_id", "left_semi").withColumn(
        "list_id", list_id
    )
    return write_address_lists(panel, path)
