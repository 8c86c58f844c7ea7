"""Summary metrics for a completed collection: record volume and validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.measures import (
    DELIVERY_FEE,
    PRICE,
    aggregate_tallies,
    record_count,
    with_tallies,
)
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import is_available


def status_counts() -> list[Column]:
    """Return aggregates over tally columns for the total, success and error record counts."""
    status = F.col("scrape_status")
    return [
        record_count().alias("n_records"),
        record_count(status == "success").alias("n_success"),
        record_count(status == "error").alias("n_error"),
    ]


def _validity_aggregates() -> list[Column]:
    n_valid = record_count(is_available())
    valid_pct = F.call_function("div", n_valid * 100, record_count()).cast("int")
    return [n_valid.alias("n_valid"), valid_pct.alias("valid_pct")]


def run_summary(observations: DataFrame) -> DataFrame:
    """Return record counts, valid percentage (rounded down), platforms and cities per run."""
    tallies = aggregate_tallies(
        observations, "run_id", "platform", "city", "restaurant_available"
    )
    return tallies.groupBy("run_id").agg(
        record_count().alias("n_records"),
        *_validity_aggregates(),
        F.sort_array(F.collect_set("platform")).alias("platform_keys"),
        F.sort_array(F.collect_set(F.nullif("city", F.lit("")))).alias("cities"),
    )


def run_platform_summary(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return status counts, mean focus product price and mean delivery fee per run and platform."""
    return (
        with_tallies(observations)
        .groupBy("run_id", "platform")
        .agg(
            *status_counts(),
            record_count(is_available()).alias("n_valid"),
            PRICE.mean(is_available() & market.is_focus()).alias("focus_price"),
            DELIVERY_FEE.mean(is_available()).alias("avg_fee"),
        )
    )


def platform_status(observations: DataFrame) -> DataFrame:
    """Return status counts and valid percentage per platform, plus a total row (null platform)."""
    tallies = aggregate_tallies(
        observations, "platform", "scrape_status", "restaurant_available"
    )
    return tallies.rollup("platform").agg(*status_counts(), *_validity_aggregates())
