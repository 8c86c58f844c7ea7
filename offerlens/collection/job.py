"""Collection job: build and save observation records, then summarize and report on them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.collection import summaries
from offerlens.collection.records import (
    COLLECTED_SCHEMA,
    INPUT_TABLES,
    build_observation_records,
)
from offerlens.market import Market
from offerlens.operators.skew import skew_aware_join
from offerlens.plans.work_lists import add_address_numbers
from offerlens.report import publish
from offerlens.report.kpis import kpi_columns
from offerlens.session import cached, checkpoint_reliably
from offerlens.sources import exports
from offerlens.sources.stored import save_tables, write_concurrently
from offerlens.sources.tables import Tables

logger = logging.getLogger(__name__)


def collect(
    tables: Tables,
    output: str,
    platforms: Sequence[str] = (),
    address_limit: int | None = None,
) -> DataFrame:
    """Build the observation records, write them to `output` and return them.

    `platforms` and `address_limit` (the first N addresses of each list) filter the input; an
    empty value or a limit below 1 disables that filter. No combined output is written if nothing
    was collected.
    """
    if not _collect_to_json(tables, output, platforms, address_limit):
        return tables.spark.createDataFrame([], COLLECTED_SCHEMA)
    with cached(_read_saved_records(tables, output)) as records:
        aggregates = _aggregate_by_run(records, tables)
        write_concurrently(
            tables.spark,
            _additional_output_writers(records, aggregates, output, tables.market),
        )
    return records


def collect_and_report(
    tables: Tables,
    output: str,
    platforms: Sequence[str] = (),
    address_limit: int | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Collect records, write each run's report and return the KPIs per run and platform.

    The report is built from the saved combined JSON and written to a separate directory. If it
    fails, the records are unaffected, and `report_only` rebuilds it without collecting again.
    """
    if report_only or _collect_to_json(tables, output, platforms, address_limit):
        with cached(_read_saved_records(tables, output)) as records:
            aggregates = _aggregate_by_run(records, tables)
            builders = publish.get_report_builders(
                records, aggregates, tables, ["run_id"]
            )
            writers = [
                partial(publish.save_tables, tables.spark, f"{output}/report", builders)
            ]
            if not report_only:
                writers += _additional_output_writers(
                    records, aggregates, output, tables.market
                )
            write_concurrently(tables.spark, writers)
    else:
        aggregates = _aggregate_by_run(
            tables.spark.createDataFrame([], COLLECTED_SCHEMA), tables
        )
    grouped = aggregates.groupBy("run_id", "platform")
    return grouped.agg(*summaries.status_counts(), *kpi_columns(tables.market))


def _collect_to_json(
    tables: Tables, output: str, platforms: Sequence[str], address_limit: int | None
) -> bool:
    """Compute the records once and write them directly to JSON; return whether any were written."""
    inputs = {name: tables[name] for name in INPUT_TABLES}
    inputs["visits"] = _filter_visits(
        inputs["visits"], inputs["addresses"], platforms, address_limit
    )
    if not inputs["visits"].isEmpty():
        json_lines = exports.write_platform_json(
            build_observation_records(**inputs), output
        )
        if not json_lines.isEmpty():
            exports.write_combined_json(json_lines, output)
            return True
    logger.warning("Nothing was collected")
    return False


def _read_saved_records(tables: Tables, output: str) -> DataFrame:
    return exports.read_json(tables.spark, f"{output}/combined_json", COLLECTED_SCHEMA)


def _aggregate_by_run(records: DataFrame, tables: Tables) -> DataFrame:
    return publish.build_report_aggregates(records, tables.market, ["run_id"])


def _additional_output_writers(
    records: DataFrame, aggregates: DataFrame, output: str, market: Market
) -> list[Callable]:
    return [
        partial(exports.write_csv, records, f"{output}/combined_csv"),
        partial(_save_summaries, aggregates, output, market),
    ]


def _filter_visits(
    visits: DataFrame,
    addresses: DataFrame,
    platforms: Sequence[str],
    address_limit: int | None,
) -> DataFrame:
    if platforms:
        visits = visits.where(F.col("platform").isin(*platforms))
    if address_limit and address_limit > 0:
        first_addresses = add_address_numbers(addresses).where(
            F.col("address_no") <= address_limit
        )
        first_addresses = checkpoint_reliably(first_addresses.select("address_id"))
        visits = skew_aware_join(visits, first_addresses, ["address_id"], "left_semi")
    return visits


def _save_summaries(records: DataFrame, output: str, market: Market) -> None:
    table_builders = {
        "run_summary": partial(summaries.run_summary, records),
        "run_platform_summary": partial(
            summaries.run_platform_summary, records, market
        ),
        "platform_status": partial(summaries.platform_status, records),
    }
    saved_tables = save_tables(records.sparkSession, output, table_builders)
    for row in saved_tables["platform_status"].toLocalIterator():
        platform = row.platform or "In all"
        logger.info("%s: %d successes, %d errors", platform, row.n_success, row.n_error)
