"""Tests for store page parsing, record assembly and the collection job, using synthetic pages."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offerlens import Tables
from offerlens.collection import job, menus, pages
from offerlens.collection.records import (
    COLLECTED_SCHEMA,
    INPUT_TABLES,
    build_observation_records,
)
from offerlens.functions import page_text
from offerlens.operators.skew import HeavyKeys
from offerlens.report import publish
from offerlens.report.queries import fee_by_zone_type
from offerlens.sources import exports
from offerlens.sources.stored import StoredTable
from tests.support import at, get_physical_plan, table, values, write_folder


def test_parses_fee_with_each_rule(spark):
    expected = {
        "Envío gratis": (0, 0, 0),
        "Free delivery": (0, None, None),
        "Envío $29.50": (29.5, 29.5, 29.5),
        "$ 1,250.00": (1250, 1250, 1250),
        "Envío gratis en pedidos de $99": (99, 0, 0),
        "$0.99": (0.99, 0.99, 0),
        "Envío gratis, $99": (None, 0, 0),
        "$12.345": (12.35, 12.35, 12.35),
        "9" * 60: (None, None, None),
        "": (None, None, None),
        None: (None, None, None),
    }
    fees = page_text.parse_fee_by_rule(F.col("text"))
    fee_cols = [
        fees[rule].cast("double")
        for rule in ("number_first", "free_first", "zero_prefix")
    ]
    df = spark.createDataFrame([(text,) for text in expected], "text string").select(
        "*", *fee_cols
    )
    assert {row[0]: row[1:] for row in df.collect()} == expected


def test_eta_uses_first_non_null_text_even_if_unparseable(spark):
    cases = [
        (["20-30 min"], (20, 30)),
        ([None, "40\xa0–\xa030"], (40, 30)),
        (["25 min (antes 35-45)"], (35, 45)),
        (["25 a 35 min"], (35, 45)),
        (["20—30 min"], (30, 40)),
        (["25 MIN"], (None, None)),
        (["", "20-30 min"], (None, None)),
        (["5-99999999999 min"], (None, None)),
        ([f"{2**31 - 1} min"], (None, None)),
        (["7" * 200_000 + " y 15 min"], (15, 25)),
        (None, (None, None)),
    ]
    captures = pages.with_eta(
        table(spark, "captures", *({"eta_texts": t} for t, _ in cases))
    )
    actual = values(
        captures, "capture_id", "estimated_delivery_min", "estimated_delivery_max"
    )
    assert [row[1:] for row in actual] == [bounds for _, bounds in cases]


def test_selects_store_card_by_name_or_falls_back_to_first(spark):
    cards = [[None, "Otro", "LA BRASA ★", "Brasa"], [None, "Brása"], [], None]
    captures = table(spark, "captures", *({"card_texts": texts} for texts in cards))
    assert values(pages.select_store_cards(captures).drop("restaurant")) == [
        (1, "name", 3, "LA BRASA ★"),
        (2, "first", 1, None),
        (3, "none", None, None),
        (4, "none", None, None),
    ]


def test_trims_promo_badges_and_keeps_first_five_distinct(spark):
    badges = [
        "\xa0uno\n",
        "uno",
        None,
        " ok ",
        "🔥🔥",
        "Uno",
        "dos",
        "tres",
        "cuatro",
        "cinco",
    ]
    captures = pages.with_promotions(
        table(spark, "captures", {"promo_texts": badges}, {})
    )
    assert values(captures, "discounts_active", "n_distinct") == [
        ([], 0),
        (["uno", "Uno", "dos", "tres", "cuatro"], 6),
    ]


def test_extracts_price_from_first_line_with_search_term_and_amount(spark):
    lines_by_page = [
        ["Aros $85", "TORRE DOBLE $107.50 antes $120", "Torre Doble XL $140"],
        ["Torre Doble agotada", "x" * 100_000 + " combo torre doble $1,139"],
        ["Torre Doble 95"],
        ["Torre Doble $,", "Torre Doble $99"],
    ]
    lines = [
        {"capture_id": capture_id, "pos": pos, "line_text": text}
        for capture_id, texts in enumerate(lines_by_page, start=1)
        for pos, text in enumerate(texts, start=1)
    ]
    prices = menus.extract_product_prices(
        table(spark, "captures", {}, {}, {}, {}),
        table(spark, "products", {}),
        table(spark, "menu_lines", *lines),
    )
    assert values(prices, "capture_id", "line_pos", "price_product") == [
        (1, 2, Decimal("107.50")),
        (2, 2, 1139),
        (3, None, None),
        (4, 1, None),
    ]


def test_bundle_makes_price_ambiguous_and_unknown_items_are_catalog_candidates(spark):
    menu = [
        "Combo con torre doble $150",
        "Torre Doble $100",
        "Flan\nCasero $40",
        "Té · 2 $",
        "$9",
    ]
    lines = [
        {"capture_id": n, "line_text": text}
        for n in (1, 2, 3)
        for text in menu[n - 1 :]
    ]
    inputs = (
        table(spark, "captures", {}, {}, {"card_texts": ["Otro"]}),
        table(spark, "products", {}),
        table(spark, "menu_lines", *lines),
    )
    assert values(menus.compute_match_quality(*inputs)) == [
        ("torre_doble", 3, 2, 1, 50)
    ]
    assert values(menus.find_catalog_candidates(*inputs)) == [("Brasa", "flan", 2, 40)]


def test_candidate_grouping_ignores_descriptions_and_price_qualifiers(spark):
    texts = [
        "Emparedado XL $40",
        "Emparedado XL desde MX$50, c/u",
        "Emparedado XLdesde MX$60, c/u",
        "Emparedado XL Rinde 2 porciones, 480 kcal $70",
        "Emparedado XL Rinde 2 porciones, 480 kcal desde MX$80",
        "Emparedado XL (350 g) $90",
        "Emparedado XL (350 g) desde MX$100",
        "Emparedado XLarge $5",
    ]
    lines = [{"capture_id": n, "line_text": text} for n, text in enumerate(texts, 1)]
    inputs = [
        ("captures", *[{}] * len(texts)),
        ("products", {}),
        ("menu_lines", *lines),
    ]
    assert values(
        menus.find_catalog_candidates(*(table(spark, *args) for args in inputs))
    ) == [
        ("Brasa", "emparedado xl", 7, 70),
        ("Brasa", "emparedado xlarge", 1, 5),
    ]


@pytest.fixture
def raw_run(spark, tmp_path):
    """Return input tables with four visits: one success and one for each of three failure modes."""
    page = {"fee_texts": ["$29"], "eta_texts": ["22-32"], "captured_at": at(hours=1)}
    folder = write_folder(
        tmp_path / "data",
        platforms=[{}],
        products=[{}],
        addresses=[{}, {"address_id": "a2"}],
        runs=[{"product_ids": ["torre_doble", "torre_doble", "unknown"]}],
        visits=[
            {},
            {"failure": "Timeout", "site_loaded": False},
            {"platform": "rival_a", "site_loaded": False},
            {"address_id": "a2"},
        ],
        captures=[
            page,
            page | {"visit_id": 2},
            page | {"visit_id": 4, "card_texts": []},
        ],
        menu_lines=[
            {"capture_id": n, "line_text": "Torre Doble $107.50"} for n in (1, 2, 3)
        ],
    )
    return Tables(spark, folder)


def test_collect_writes_every_visit_to_all_outputs(spark, raw_run, tmp_path):
    records = job.collect(raw_run, str(tmp_path))
    assert values(
        records, "visit_id", "error_message", "service_fee", "final_price_total"
    ) == [
        (1, None, Decimal("8.60"), Decimal("145.10")),
        (2, "Timeout", None, None),
        (3, "No se pudo cargar rival_a", None, None),
        (4, "Restaurante Brasa no encontrado", None, None),
    ]
    for exported_df in (
        exports.read_json(spark, f"{tmp_path}/platform_json", COLLECTED_SCHEMA),
        exports.read_json(spark, f"{tmp_path}/combined_json", COLLECTED_SCHEMA),
        exports.read_csv(spark, f"{tmp_path}/combined_csv", COLLECTED_SCHEMA),
    ):
        assert values(exported_df, *records.columns) == values(records)
    status = StoredTable(spark, f"{tmp_path}/platform_status").read()
    counts = values(status, "platform", "n_success", "n_error")
    assert counts == [("own", 1, 2), ("rival_a", 0, 1), (None, 1, 3)]


def test_collect_applies_platform_filter_and_address_limit(raw_run, tmp_path):
    records = job.collect(raw_run, str(tmp_path), platforms=["own"], address_limit=1)
    assert values(records, "visit_id") == [(1,), (2,)]


def test_negative_address_limit_includes_all_addresses(raw_run, tmp_path):
    assert job.collect(raw_run, str(tmp_path), address_limit=-1).count() == 4


def test_visits_are_deduplicated_once_when_broadcast_is_disabled(
    raw_run, as_if_huge, monkeypatch
):
    plans, original_of = [], HeavyKeys.of

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_of(df, *args)

    monkeypatch.setattr(HeavyKeys, "of", capture_plan)
    records = build_observation_records(
        **{name: raw_run[name] for name in INPUT_TABLES}
    )
    dedup_pattern = re.compile(r"hashpartitioning\(.*site_loaded")
    assert plans and not any(map(dedup_pattern.search, plans))
    assert len(dedup_pattern.findall(get_physical_plan(records))) == 1


def test_missing_zone_types_raises_in_chart_and_warns_in_report(
    spark, raw_run, tmp_path, caplog
):
    (tmp_path / "data" / "zone_types.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="zone_types"):
        fee_by_zone_type(spark, raw_run.folder)
    assert job.collect_and_report(raw_run, str(tmp_path)).count() == 2
    assert "no table 'zone_types'" in caplog.text


def test_empty_collection_writes_no_output(raw_run, tmp_path):
    assert (
        job.collect_and_report(
            raw_run, f"{tmp_path}/out", platforms=["other"]
        ).collect()
        == []
    )
    assert not (tmp_path / "out").exists()


def test_collect_raises_on_missing_configuration(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="addresses"):
        job.collect(Tables(spark, str(tmp_path)), f"{tmp_path}/out")


def test_failed_report_can_be_rebuilt_from_saved_records(
    raw_run, tmp_path, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(publish, "save_tables", raise_os_error)
        job.collect_and_report(raw_run, str(tmp_path))
    kpis = job.collect_and_report(raw_run, str(tmp_path), report_only=True)
    actual = values(kpis, "platform", "n_records", "avg_fee")
    assert actual == [("own", 3, 29), ("rival_a", 1, None)]
    assert len(list((tmp_path / "combined_json").iterdir())) == 1
    assert len(list((tmp_path / "report").iterdir())) == 11
