"""Observation keys, filters and deduplication shared by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("run_id", "platform", "address_id", "product_id")
OFFER_KEY = ("platform", "address_id", "product_id")


def is_available() -> Column:
    """Return whether a record is valid for analysis. Error records pass but have no metrics."""
    return F.col("restaurant_available")


def filter_available(observations: DataFrame) -> DataFrame:
    """Keep records whose restaurant was available; a null flag counts as unavailable."""
    return observations.where(is_available())


def filter_known_availability(observations: DataFrame) -> DataFrame:
    """Keep records with a known restaurant and availability, excluding failed scrapes."""
    return observations.where(F.col("scrape_status") != "error").dropna(
        subset=["restaurant", "restaurant_available"]
    )


def deduplicate_records(observations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key and `columns`, dropping redelivered duplicates.

    Records with the same key are identical, so a distinct over the selected columns is enough.
    This keeps the shuffled rows narrow and drops duplicates on the map side.
    """
    return observations.select(*RECORD_KEY, *columns).distinct()
