"""Jobs that compute and write the report tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.calendar import to_local_time
from offerlens.functions.measures import aggregate_tallies, record_count
from offerlens.market import Market
from offerlens.promotions.classes import REPORT_TAXONOMY
from offerlens.promotions.mix import promo_mix
from offerlens.report import charts, kpis
from offerlens.report.findings import competitor_findings
from offerlens.session import checkpoint_reliably
from offerlens.sources import snapshots
from offerlens.sources.stored import StoredTable, memoize, save_tables
from offerlens.sources.tables import Tables

logger = logging.getLogger(__name__)

MAX_NAMES_IN_WARNING = 5

CHARTS = (
    "price_by_product",
    "fee_by_zone_type",
    "eta_by_city",
    "free_delivery_by_city",
    "total_cost_heatmap",
    "fee_breakdown",
    "promo_mix",
)

# Observation columns that the report reads.
REPORT_INPUTS = (
    "platform",
    "scrape_status",
    "address_id",
    "city",
    "zone_type",
    "product_id",
    "product_name",
    "product_category",
    "price_product",
    "delivery_fee",
    "service_fee",
    "estimated_delivery_min",
    "estimated_delivery_max",
    "discounts_active",
    "restaurant_available",
    "final_price_total",
)


def build_report_aggregates(
    observations: DataFrame, market: Market, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate observations in one scan for the tables that compare platforms and locations.

    Those tables only distinguish the focus product and category, so other values share a bucket.
    Product names are kept only when `by` is empty; per run or folder, that grain would barely
    reduce the row count.
    """

    def bucket_other_values(column: str, value: str) -> Column:
        return (
            F.when(F.col(column) == value, value)
            .otherwise(f"not {value}")
            .alias(column)
        )

    product_buckets = [
        bucket_other_values("product_id", market.focus_product),
        bucket_other_values("product_category", market.focus_category),
    ]
    grain = [
        "platform",
        "city",
        "zone_type",
        "restaurant_available",
        "scrape_status",
        *product_buckets,
    ]
    return checkpoint_reliably(
        aggregate_tallies(observations, *(by or ["product_name"]), *grain)
    )


def get_report_builders(
    observations: DataFrame,
    aggregates_df: DataFrame,
    config: Tables,
    by: Sequence[str] = (),
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the header, KPIs, findings, charts and `made_at`, keyed by table name.

    `aggregates_df` is the result of `build_report_aggregates` on `observations`, and `config`
    supplies the market and label tables. Records with a null platform count only in the header.
    """
    market, (platforms, cities) = config.market, config.read(
        "platforms", "listed_cities"
    )
    zone_types = config.or_empty(
        "zone_types", "the two charts by type of zone will be empty"
    )
    records_df, metrics_df = (
        df.dropna(subset="platform") for df in (observations, aggregates_df)
    )
    price_source_df = metrics_df if "product_name" in metrics_df.columns else records_df
    get_city_charts = memoize(
        partial(charts.city_charts, metrics_df, platforms, cities, by)
    )
    builders = {
        "eta_by_city": lambda by: get_city_charts()["eta_by_city"],
        "promo_mix": partial(promo_mix, records_df, REPORT_TAXONOMY),
        "header": partial(kpis.header, observations, platforms),
        "competitor_findings": partial(competitor_findings, aggregates_df, market),
        "total_cost_heatmap": partial(
            charts.total_cost_heatmap, metrics_df, zone_types, market
        ),
        "kpi_by_platform": partial(kpis.kpi_by_platform, metrics_df, market),
        "price_by_product": partial(
            charts.price_by_product, price_source_df, platforms
        ),
        "fee_by_zone_type": partial(
            charts.fee_by_zone_type, metrics_df, platforms, zone_types
        ),
        "fee_breakdown": partial(charts.fee_breakdown, metrics_df, platforms, market),
        "free_delivery_by_city": lambda by: get_city_charts()["free_delivery_by_city"],
    }
    now = to_local_time(F.current_timestamp(), market.time_zone).alias("made_at")
    build_made_at = partial(config.spark.range(1, numPartitions=1).select, now)
    return {name: partial(builder, by=by) for name, builder in builders.items()} | {
        "made_at": build_made_at
    }


def write_report(observations: DataFrame, config: Tables, output: str) -> DataFrame:
    """Write the tables from `get_report_builders` under `output` and return the header.

    Raises ValueError if there are no observations.
    """
    aggregates_df = build_report_aggregates(observations, config.market)
    if aggregates_df.isEmpty():
        raise ValueError("There are no observations to report on")
    return save_tables(
        config.spark, output, get_report_builders(observations, aggregates_df, config)
    )["header"]


def write_folder_reports(files_df: DataFrame, config: Tables, output: str) -> DataFrame:
    """Write the report tables for every snapshot folder under `output` and return the headers.

    Each header also includes `chart_rows`, a row count for each of `CHARTS`, and the names of the
    folder's `skipped_files`. A folder with no records gets only a header. Raises ValueError if
    no folder has records.
    """
    load_result = snapshots.load_records(
        snapshots.select_current_files(files_df), fields=REPORT_INPUTS
    ).required()
    aggregates_df = build_report_aggregates(
        load_result.records, config.market, ["folder"]
    )
    builders = get_report_builders(
        load_result.records, aggregates_df, config, ["folder"]
    )
    build_header = builders.pop("header")
    saved_tables = save_tables(config.spark, output, builders)

    # Union one row per folder, chart row and skipped file, then aggregate by folder.
    entry_dfs = [files_df.select("folder").distinct(), load_result.skipped_files]
    entry_dfs += [
        saved_tables[chart].select("folder", F.lit(chart).alias("chart"))
        for chart in CHARTS
    ]
    chart_counts = (F.count_if(F.col("chart") == chart) for chart in CHARTS)
    folder_summary_df = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entry_dfs)
        .groupBy("folder")
        .agg(
            F.array(*chart_counts).alias("chart_rows"),
            F.sort_array(F.collect_list("file_name")).alias("skipped_files"),
        )
    )
    headers_df = folder_summary_df.join(build_header(), "folder", "left").select(
        "folder",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_records", "n_valid", "n_addresses", "n_cities")
        ),
        F.coalesce("platform_labels", F.array()).alias("platform_labels"),
        "chart_rows",
        "skipped_files",
    )
    return StoredTable(config.spark, f"{output}/header").replace(headers_df)


def write_folder_kpis(files_df: DataFrame, config: Tables, output: str) -> DataFrame:
    """Write the KPIs and findings for every snapshot folder under `output` and return the KPIs.

    Charts are also written if `config` has their label tables. Unreadable files are listed in
    `skipped_files`, and folders with no records in `folders_without_records`. Raises ValueError
    if no folder has records.
    """
    load_result = snapshots.load_records(
        snapshots.select_current_files(files_df), fields=REPORT_INPUTS
    ).required()
    records_df = load_result.records
    market = config.market
    aggregates_df = build_report_aggregates(records_df, market, ["folder"])

    def compute_folder_kpis() -> DataFrame:
        by_platform = aggregates_df.dropna(subset="platform").groupBy(
            "folder", "platform"
        )
        return by_platform.agg(
            record_count().alias("n_records"), *kpis.kpi_columns(market)
        )

    def find_folders_without_records() -> DataFrame:
        loaded_folders_df = records_df.select("folder").distinct()
        return (
            files_df.select("folder")
            .distinct()
            .join(loaded_folders_df, "folder", "left_anti")
        )

    builders = {
        "kpi_by_platform": compute_folder_kpis,
        "competitor_findings": partial(
            competitor_findings, aggregates_df, market, ["folder"]
        ),
        "folders_without_records": find_folders_without_records,
        "skipped_files": lambda: load_result.skipped_files,
    }
    if "platforms" in config and "zone_types" in config:
        report_builders = get_report_builders(
            records_df, aggregates_df, config, ["folder"]
        )
        builders = {
            name: report_builders[name] for name in (*CHARTS, "made_at")
        } | builders
    saved_tables = save_tables(files_df.sparkSession, output, builders)
    if sample_rows := saved_tables["folders_without_records"].take(
        MAX_NAMES_IN_WARNING
    ):
        folder_names = ", ".join(row.folder for row in sample_rows)
        logger.warning(
            "No records in folders such as %s; all are listed under %s",
            folder_names,
            output,
        )
    return saved_tables["kpi_by_platform"]
