"""Tests for ingesting captures and snapshot folders into history tables and querying the result."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offerlens import Tables
from offerlens.catalog import get_query_registry
from offerlens.collection.records import INPUT_TABLES, build_observation_records
from offerlens.definitions import load_sql_definitions
from offerlens.history.collected import CollectedHistory
from offerlens.sources import importing
from offerlens.sources.snapshot_runs import SnapshotImport
from offerlens.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    at,
    counting_rows_read,
    measuring_stages,
    run_sql,
    table,
    values,
    make_wide_observations,
    write_folder,
)

QUERIES = get_query_registry()
SQL = load_sql_definitions()


def snapshot(platform, observed_at, price=100, fee=20):
    return {
        "platform": platform,
        "timestamp": observed_at.isoformat(),
        "scrape_status": "success",
        "address_id": "a1",
        "city": "Valdoria",
        "zone": "Centro",
        "zone_type": "popular",
        "product_id": "torre_doble",
        "product_name": "Torre",
        "product_category": "fast_food",
        "restaurant": "Brasa",
        "restaurant_available": True,
        "price_product": price,
        "delivery_fee": fee,
        "service_fee": price // 10,
        "final_price_total": price + fee + price // 10,
        "estimated_delivery_min": 20,
        "estimated_delivery_max": 20 + fee,
        "discounts_active": [] if fee else ["Envío gratis"],
    }


def test_platform_files_form_single_run_in_comparisons_and_charts(spark, tmp_path):
    offers = {"own": (100, 30), "rival_a": (80, 20), "rival_b": (200, 0)}
    for minute, (platform, price_and_fee) in enumerate(offers.items()):
        record = snapshot(platform, at(0, 12, minutes=minute), *price_and_fee)
        (tmp_path / f"{platform}_2025-03-03_12-00.json").write_text(
            json.dumps([record])
        )
    tables = Tables(spark, f"{tmp_path}/data")
    labels = [
        {"platform": p, "platform_label": p[-1].upper(), "service_rate": 0.1}
        for p in offers
    ]
    tables.create("platforms", table(spark, "platforms", *labels))
    tables.create("zone_types", table(spark, "zone_types", {"zone_type": "popular"}))
    importing.import_snapshots(tables, str(tmp_path))

    def run_query(name, *columns):
        return values(QUERIES[name](spark, tables.folder), *columns)

    expected_excess = [("own", 32), ("rival_a", 0), ("rival_b", 112)]
    assert (
        run_query("cheapest_platform_share", "platform", "avg_excess")
        == expected_excess
    )
    assert run_query("matched_price_index", "rival", F.round("price_index", 6)) == [
        ("rival_a", 125),
        ("rival_b", 50),
    ]
    assert run_query("basket_costs", "cost_rank", "order_total") == [
        (1, 108),
        (2, 140),
        (3, 220),
    ]
    assert run_query("fee_parity_subsidy") == [("Valdoria", "Centro", 1, 1, 30, 30)]
    for chart, metric, expected in [
        ("price_by_product", "avg_price", (80, 200, 100)),
        ("fee_by_zone_type", "avg_fee", (20, 0, 30)),
        ("eta_by_city", "avg_eta", (30, 20, 35)),
        ("free_delivery_by_city", "free_pct", (0, 100, 0)),
        ("fee_breakdown", "stacked_total", (108, 220, 140)),
    ]:
        assert run_query(chart, "platform_label", metric) == list(zip("ABN", expected))
    assert run_query("total_cost_heatmap", *(f"{p}_total" for p in offers)) == [
        (140, 108, 220)
    ]
    assert run_query("promo_mix", "platform", "pct") == [("rival_b", 100)]


def test_incremental_import_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("made-up failure")

    tables = Tables(spark, f"{tmp_path}/data")
    (tmp_path / "own_1.json").write_text(json.dumps([snapshot("own", at(0))]))
    importing.import_snapshots(tables, str(tmp_path))
    (tmp_path / "own_2.json").write_text(json.dumps([snapshot("own", at(1))]))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(StoredTable, "upsert", raise_os_error)
        importing.import_snapshots(tables, str(tmp_path))
    for _ in range(2):
        importing.import_snapshots(tables, str(tmp_path))
        assert values(tables["observations"], "observed_at") == [(at(0),), (at(1),)]
    assert (
        tables["snapshot_files"].count()
        == QUERIES["run_summary"](spark, tables.folder).count()
    )


def test_late_arriving_file_that_fills_time_gap_merges_runs(spark, tmp_path):
    bodies = [
        [
            snapshot("own", at(0)),
            snapshot("rival_a", at(0, 4)),
            snapshot("own", at(0, 5)),
        ],
        [
            snapshot("rival_b", at(0, 2)),
            snapshot("own", at(0), price=1),
            {"platform": "own"},
        ],
        {"made up": "no array"},
    ]
    files = [
        {"file_name": f"{n}.json", "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    ]
    importer = SnapshotImport(spark, str(tmp_path))

    def import_and_get_hours(n_files):
        importer.add(table(spark, "snapshot_files", *files[:n_files]))
        return values(importer.read(), F.hour("observed_at"), F.hour("run_started_at"))

    assert import_and_get_hours(1) == [(0, 0), (4, 4), (5, 4)]
    assert import_and_get_hours(3) == [(0, 0), (2, 0), (4, 0), (5, 5)]
    assert importer.read().where("price_product = 1").isEmpty()
    assert values(importer.quarantine.read(), "file_name", "record_pos") == [
        ("1.json", 3)
    ]
    assert values(importer.files.read().where("was_skipped"), "file_name") == [
        ("2.json",)
    ]


def test_imported_runs_match_sql_definition(spark, data_root):
    folder = str(data_root / "sf0.01")
    result = QUERIES["import_snapshot_runs"](spark, folder)
    assert_same_rows(result.drop("run_id"), run_sql(folder, SQL["snapshot_runs"]))
    runs = values(result.select("run_id", "folder", "run_started_at").distinct())
    assert len(runs) == len({run[0] for run in runs}) == len({run[1:] for run in runs})


def test_snapshot_import_is_independent_of_batch_order(
    spark, awkward_folder, tmp_path, as_if_huge
):
    files = Tables(spark, awkward_folder)["snapshot_files"]
    importer = SnapshotImport(spark, str(tmp_path))
    for batch_id in (1, 0, 1):
        importer.add(files.where(F.col("file_id") % 2 == batch_id))
    assert_same_rows(
        importer.read().drop("run_id"), run_sql(awkward_folder, SQL["snapshot_runs"])
    )


def test_snapshot_import_refuses_to_shadow_existing_observations(spark, awkward_folder):
    with pytest.raises(FileExistsError):
        SnapshotImport(spark, awkward_folder)


def test_retry_replaces_error_and_propagates_to_trends_checks_and_streams(
    spark, tmp_path
):
    retried_at = at(42)
    folder = write_folder(
        tmp_path / "data",
        platforms=[{}],
        products=[{}],
        addresses=[{"city": "Valdoria"}, {"address_id": "a2"}],
        runs=[{}],
        observations=[{"run_id": 1, "address_id": "a2", "delivery_fee": 5}] * 2,
        visits=[
            {"failure": "Timeout"},
            {"visited_at": retried_at},
            {"address_id": "a2"},
        ],
        captures=[
            {"visit_id": n, "fee_texts": ["$29.50"], "captured_at": retried_at}
            for n in (2, 3)
        ],
    )
    for _ in range(2):
        history = QUERIES["collect_into_history"](spark, folder, folder)
        stored_rows = values(history, "address_id", "visit_id", "delivery_fee")
        assert stored_rows == [("a1", 2, Decimal("29.50")), ("a2", None, 5)]
    assert Tables(spark, folder)["observations"].where("loaded_at IS NULL").isEmpty()
    trends = values(QUERIES["weekly_trends"](spark, folder), "week_start", "avg_fee")
    assert trends == [(at(0).date(), 5), (retried_at.date(), 29.5)]
    assert QUERIES["required_field_check"](spark, folder).count()
    deduped_df = QUERIES["stream_dedupe_observations"](spark, folder)
    assert values(deduped_df, "address_id", "scrape_status") == [
        ("a1", "success"),
        ("a2", "success"),
    ]


def test_collected_history_is_independent_of_batch_order(
    spark, awkward_folder, tmp_path
):
    tables = Tables(spark, awkward_folder)
    history = CollectedHistory(spark, str(tmp_path))
    records = build_observation_records(
        **{name: tables[name] for name in INPUT_TABLES}
    ).checkpoint()
    history.start(tables["observations"])
    for batch_id in (2, 0, 1, 2):
        history.add(
            records.where(F.col("visit_id") % 3 == batch_id), F.col("observed_at")
        )
    expected = run_sql(awkward_folder, SQL["collect_into_history"])
    assert_same_rows(history.read().drop("loaded_at"), expected)


def test_large_history_avoids_full_shuffle_on_init_upsert_and_read(
    spark, tmp_path, as_if_huge
):
    rows = make_wide_observations(1000)
    history = CollectedHistory(spark, str(tmp_path))
    with measuring_stages(spark) as stages:
        history.start(table(spark, "observations", *rows, *rows[:10]))
        for visit_id, status in enumerate(["error", "success"]):
            record = table(
                spark, "observations", {"run_id": 1000, "scrape_status": status}
            )
            history.add(
                record.withColumn("visit_id", F.lit(visit_id).cast("long")), F.lit(None)
            )
        actual = values(history.read(), "run_id", "visit_id", "full_address")
    assert actual[:-1] == [(row["run_id"], None, row["full_address"]) for row in rows]
    assert actual[-1] == (1000, 1, None)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 400_000
    deduped_df = QUERIES["stream_dedupe_observations"](spark, str(tmp_path))
    assert values(deduped_df, "run_id", "scrape_status") == [
        (n, "success") for n in range(1001)
    ]


def test_menu_lines_are_scanned_once_for_both_batches(spark, tmp_path):
    # The menu text is synthetic.
    lines = [
        {"capture_id": 1 + n % 2, "line_text": "Torre Doble $99"} for n in range(5000)
    ]
    folder = write_folder(
        tmp_path,
        platforms=[{}],
        products=[{}],
        addresses=[{}],
        runs=[{}, {}],
        visits=[{}, {"run_id": 2, "visited_at": at(42)}],
        captures=[{"visit_id": 1}, {"visit_id": 2}],
        menu_lines=lines,
    )
    with counting_rows_read(spark) as read_counts:
        history = QUERIES["collect_into_history"](spark, folder)
    assert values(history, "visit_id", "price_product") == [(1, 99), (2, 99)]
    assert len(lines) <= sum(read_counts) < 2 * len(lines)


def test_materialized_store_pages_produce_same_records_for_edge_case_captures(
    spark, tmp_path
):
    # The page text is synthetic.
    page = {
        "capture_id": 1,
        "fee_texts": [None, "$10"],
        "promo_texts": ["2x1", None, ""],
    }
    folder = write_folder(
        tmp_path,
        platforms=[{}],
        products=[{}],
        addresses=[{}],
        runs=[{}] * 3,
        visits=[
            {"visit_id": n, "run_id": n, "visited_at": at(25 * n)} for n in (1, 2, 3, 1)
        ],
        captures=[
            page,
            page,
            {"visit_id": 2, "card_texts": [None]},
            {"visit_id": 3, "card_texts": None},
            {"visit_id": 3, "restaurant": None},
            {"visit_id": None},
        ],
        menu_lines=[{"line_text": text} for text in (None, "", "Torre Doble $99")],
    )
    tables = Tables(spark, folder)
    records = build_observation_records(**{name: tables[name] for name in INPUT_TABLES})
    history = QUERIES["collect_into_history"](spark, folder)
    assert values(history, *records.columns) == values(records)
    actual = values(history, "visit_id", "scrape_status", "price_product")
    assert actual == [(1, "success", 99), (2, "success", None), (3, "error", None)]


def add_visit(spark, history, visit_id, *run_ids):
    """Add a batch to the history with one successful record per run ID."""
    records = table(spark, "observations", *({"run_id": run_id} for run_id in run_ids))
    history.add(
        records.withColumn("visit_id", F.lit(visit_id).cast("long")), F.lit(None)
    )


def test_incremental_load_skips_files_outside_its_run_id_range(spark, tmp_path):
    history = CollectedHistory(spark, str(tmp_path))
    history.start(table(spark, "observations", *[{}] * 2000))
    with counting_rows_read(spark) as read_counts:
        add_visit(spark, history, 1, 2001, 2002, 2003)
        add_visit(spark, history, 2, 2001, 2003)
    assert sum(read_counts) < 100
    inserted_df = history.read().where("run_id > 2000")
    assert values(inserted_df, "run_id", "visit_id") == [
        (2001, 2),
        (2002, 1),
        (2003, 2),
    ]


def test_incremental_load_handles_empty_batches_and_null_run_ids(spark, tmp_path):
    history = CollectedHistory(spark, str(tmp_path))
    history.start(table(spark, "observations", {"run_id": 1}, {"run_id": None}))
    history.add(history.read().limit(0), F.lit(None))
    add_visit(spark, history, 1)
    add_visit(spark, history, 2, None, None)
    add_visit(spark, history, 3, None, 1, -1, -1)
    actual = values(history.read(), "run_id", "visit_id")
    assert actual == [(-1, 3), (1, None), (None, 2), (None, 3), (None, None)]
