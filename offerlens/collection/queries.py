"""Named queries that run the collection job or one of its steps on a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offerlens.collection import job, menus, pages, records, summaries
from offerlens.session import new_scratch_path
from offerlens.sources.tables import Tables


def collect_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert raw captures to observation records, including error rows, and save them."""
    return job.collect(
        Tables(spark, data_dir), output or new_scratch_path(spark, "collection")
    )


def collect_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    platforms: Sequence[str] = (),
    address_limit: int | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Collect, save and summarize records, then build each run's report from the saved output."""
    output = output or new_scratch_path(spark, "collection")
    tables = Tables(spark, data_dir)
    return job.collect_and_report(tables, output, platforms, address_limit, report_only)


def backfill_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an error row per product for failed visits and restaurants that were not found."""
    inputs = Tables(spark, data_dir).read("runs", "visits", "captures", "products")
    return records.build_error_rows(*inputs)


def match_store_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search result selected for each restaurant and whether it was a fallback."""
    return pages.select_store_cards(Tables(spark, data_dir)["captures"])


def parse_delivery_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery fee from each captured page using its platform's rule."""
    return pages.parse_delivery_fees(
        *Tables(spark, data_dir).read("captures", "visits", "platforms")
    )


def fee_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's fee metrics across all parsing rules."""
    return pages.fee_rule_effects(*Tables(spark, data_dir).read("captures", "visits"))


def parse_eta_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the estimated delivery time range from each captured page."""
    return pages.with_eta(Tables(spark, data_dir)["captures"]).select(
        "capture_id", "eta_text", "estimated_delivery_min", "estimated_delivery_max"
    )


def match_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each catalog product's price from every captured menu of its restaurant."""
    return menus.extract_product_prices(
        *Tables(spark, data_dir).read("captures", "products", "menu_lines")
    )


def menu_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each product's search terms by counting matched prices and likely bundle prices."""
    return menus.compute_match_quality(
        *Tables(spark, data_dir).read("captures", "products", "menu_lines")
    )


def catalog_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find menu items that are not yet in the catalog, as candidates to add."""
    inputs = Tables(spark, data_dir).read("captures", "products", "menu_lines")
    return menus.find_catalog_candidates(*inputs)


def clean_promo_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each page's promotion badges and keep at most five."""
    captures = pages.with_promotions(Tables(spark, data_dir)["captures"])
    return captures.select("capture_id", "discounts_active", "n_distinct")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's record count, share of valid records, platforms and cities."""
    return summaries.run_summary(Tables(spark, data_dir)["observations"])


def run_platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, errors, and mean focus price and delivery fee per run and platform."""
    tables = Tables(spark, data_dir)
    return summaries.run_platform_summary(tables["observations"], tables.market)


def platform_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, errors and the share of valid records, per platform and overall."""
    return summaries.platform_status(Tables(spark, data_dir)["observations"])
