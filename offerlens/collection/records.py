"""Build observation records: one per visit and product, including failed visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.collection import menus, pages
from offerlens.functions import page_text
from offerlens.functions.money import checkout_costs
from offerlens.functions.text import first_non_null
from offerlens.operators.newest import get_latest_per_key
from offerlens.operators.skew import skew_aware_join
from offerlens.plans.work_lists import distinct_entries
from offerlens.sources.schemas import LONG, RECORD_FIELDS, schema

COLLECTED_SCHEMA = schema(visit_id=LONG, run_id=LONG, **RECORD_FIELDS)
INPUT_TABLES = (
    "addresses",
    "products",
    "platforms",
    "runs",
    "visits",
    "captures",
    "menu_lines",
)

_STORE_KEY = ["visit_id", "restaurant"]


def build_error_rows(
    runs: DataFrame, visits: DataFrame, captures: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per failed visit-product attempt, with its error level and message."""
    stores = captures.where(pages.has_search_results()).select(*_STORE_KEY).distinct()
    attempts = _with_errors(
        _build_attempts(visits.distinct(), runs, products, visits), stores
    )
    return attempts.where(F.isnotnull("error_level")).select(
        "visit_id",
        "product_id",
        "run_id",
        "platform",
        "address_id",
        "error_level",
        "error_message",
    )


def build_observation_records(
    *,
    runs: DataFrame,
    visits: DataFrame,
    captures: DataFrame,
    menu_lines: DataFrame,
    addresses: DataFrame,
    products: DataFrame,
    platforms: DataFrame,
    stores: DataFrame | None = None,
) -> DataFrame:
    """Transform raw visits and captures into records matching `COLLECTED_SCHEMA`.

    A store page's fee, ETA and promotions apply to all of its products. Records from failed
    visits have status 'error' and null metrics, but are still marked as available.

    When several batches of visits share the same captures, persist the output of
    `parse_store_pages` and pass it as `stores` to avoid reparsing them for each batch.
    """
    locations = addresses.select(
        "address_id", "city", "zone", "zone_type", "full_address"
    )
    enriched = skew_aware_join(
        visits.distinct(), locations, ["address_id"], sized_by=visits
    )
    fee_config = platforms.select("platform", "fee_rule", "service_rate")
    enriched = skew_aware_join(
        enriched, fee_config, ["platform"], "left", sized_by=visits
    )
    attempts = _build_attempts(enriched, runs, products, visits)
    stores = (
        parse_store_pages(captures, products, menu_lines) if stores is None else stores
    )
    attempts = _with_errors(attempts, stores)

    succeeded = F.isnull("error_level")
    scraped = {
        "price_product": F.try_element_at("prices", F.col("product_id")),
        "delivery_fee": page_text.delivery_fee(F.col("fee_text"), F.col("fee_rule")),
        "estimated_delivery_min": F.col("estimated_delivery_min"),
        "estimated_delivery_max": F.col("estimated_delivery_max"),
        "screenshot_path": F.col("screenshot_path"),
    }
    service_fee, total = checkout_costs(
        F.col("price_product"), F.col("delivery_fee"), F.col("service_rate")
    )
    derived = {
        "scrape_status": F.when(succeeded, "success").otherwise("error"),
        "observed_at": F.when(succeeded, F.col("captured_at")).otherwise(
            F.col("visited_at")
        ),
        "discounts_active": F.when(succeeded, F.col("discounts_active")).otherwise(
            F.array()
        ),
        "restaurant_available": F.lit(True),
        "service_fee": service_fee,
        "final_price_total": total,
    }
    return (
        attempts.withColumns(
            {name: F.when(succeeded, value) for name, value in scraped.items()}
        )
        .withColumns(derived)
        .select(*COLLECTED_SCHEMA.names)
    )


def _build_attempts(
    visits: DataFrame, runs: DataFrame, products: DataFrame, raw_visits: DataFrame
) -> DataFrame:
    """Join each visit to the catalog products requested by its run.

    Skew is measured on `raw_visits` so that `visits` is computed only once.
    """
    requests = runs.select("run_id", "product_ids")
    product = F.explode(distinct_entries("product_ids")).alias("product_id")
    exploded = skew_aware_join(
        visits, requests, ["run_id"], sized_by=raw_visits
    ).select("*", product)
    catalog = products.select(
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        "restaurant",
    )
    counts = (
        raw_visits.groupBy("run_id")
        .count()
        .join(requests, "run_id")
        .select(product, "count")
    )
    attempts = skew_aware_join(
        exploded, catalog, ["product_id"], sized_by=counts, weight="count"
    )
    return attempts.drop("product_ids")


def parse_store_pages(
    captures: DataFrame, products: DataFrame, menu_lines: DataFrame
) -> DataFrame:
    """Parse captures with search results, keeping the latest per visit and restaurant."""
    store_captures = captures.where(pages.has_search_results())
    # Each map has at most one entry per catalog product of the restaurant.
    price_entries = F.collect_list(F.struct("product_id", "price_product"))
    prices = (
        menus.match_menu_lines(captures, products, menu_lines)
        .groupBy("capture_id")
        .agg(F.map_from_entries(price_entries).alias("prices"))
    )
    parsed = pages.with_promotions(pages.with_eta(store_captures)).select(
        *_STORE_KEY,
        "capture_id",
        "captured_at",
        "screenshot_path",
        first_non_null("fee_texts").alias("fee_text"),
        "estimated_delivery_min",
        "estimated_delivery_max",
        "discounts_active",
    )
    pages_with_prices = parsed.join(prices, "capture_id", "left")
    return get_latest_per_key(
        pages_with_prices, _STORE_KEY, ["captured_at", "capture_id"]
    )


def _with_errors(attempts: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join attempts to stores and add the level and message of the first error, if any."""
    level = (
        F.when(F.isnotnull("failure"), "address")
        .when(~F.col("site_loaded"), "site")
        .when(F.isnull("store_found"), "restaurant")
    )
    message = (
        F.when(level == "address", F.col("failure"))
        .when(level == "site", F.format_string("No se pudo cargar %s", "platform"))
        .when(
            level == "restaurant",
            F.format_string("Restaurante %s no encontrado", "restaurant"),
        )
    )
    joined = attempts.join(
        stores.withColumn("store_found", F.lit(True)), _STORE_KEY, "left"
    )
    return joined.withColumns({"error_level": level, "error_message": message})
