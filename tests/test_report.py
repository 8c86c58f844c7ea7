"""Tests for the report and the briefing, using inputs whose metrics can be verified by hand."""

import pytest

from offerlens import Market
from offerlens.briefing import comparisons, overview
from offerlens.briefing.queries import publish_executive_briefing
from offerlens.report import charts, kpis, queries
from offerlens.report.findings import competitor_findings, compute_finding_confidence
from offerlens.report.publish import CHARTS
from offerlens.sources.importing import LABEL_TABLES
from offerlens.sources.stored import StoredTable
from tests.support import at, table, values, write_folder


def observations(spark, *rows):
    return table(spark, "observations", *rows)


def test_null_fee_is_excluded_from_mean_but_counts_as_not_free(spark):
    rows = [{"delivery_fee": fee} for fee in (0, None, 5)]
    rows += [
        {"delivery_fee": 0, "restaurant_available": flag} for flag in (False, None)
    ]
    rows += [{"platform": "closed", "restaurant_available": False}]
    result = kpis.kpi_by_platform(observations(spark, *rows))
    assert values(result, "platform", "avg_fee", "free_pct", "availability_pct") == [
        ("closed", None, None, 0.0),
        ("own", 2.5, 33.3, 75.0),
    ]


def test_kpis_round_half_away_from_zero(spark):
    rows = [{"price_product": price, "delivery_fee": -price} for price in (1.00, 1.01)]
    result = kpis.kpi_by_platform(observations(spark, *rows))
    assert values(result, "avg_price", "avg_fee") == [(1.01, -1.01)]


def test_kpi_cards_show_dash_for_missing_data(spark):
    platforms = table(spark, "platforms", {}, {"platform": "unseen"})
    cards = kpis.build_kpi_cards(
        observations(spark, {"price_product": 1234.5}), platforms
    )
    cards = cards.where("kpi in ('focus_price', 'free_pct')")
    assert values(cards, "platform", "display_text") == [
        ("own", "0.0"),
        ("own", "1234.50"),
        ("unseen", "—"),
        ("unseen", "—"),
    ]


def test_fee_gap_is_relative_to_own_and_price_gap_to_rival(spark):
    df = observations(
        spark,
        {"delivery_fee": 45, "price_product": 108, "discounts_active": ["a", None]},
        {"delivery_fee": 22, "price_product": 100, "platform": "rival_b"},
    )
    gaps = [gap for _, gap in values(competitor_findings(df), "finding_rank", "gap")]
    assert gaps == pytest.approx([51.111, 0, 8, 0, 2], abs=1e-3)
    findings_without_own = competitor_findings(df.where("platform <> 'own'"))
    assert values(findings_without_own, "finding_rank", "gap")[:3] == [
        (1, 0),
        (2, 0),
        (3, -100),
    ]


def test_market_is_configurable_via_settings_file(spark, tmp_path):
    rows = [
        {"platform": "mine", "product_id": "taco", "price_product": 30},
        {"platform": "mine"},
    ]
    folder = write_folder(tmp_path, observations=rows)
    settings = '{"own": "mine", "focus_product": "taco", "required_cities": ["X"]}'
    (tmp_path / "market.json").write_text(settings)
    assert Market.from_json(settings).required_cities == ("X",)
    assert values(queries.kpi_by_platform(spark, folder), "focus_price") == [(30,)]


def test_each_report_falls_back_to_all_products_only_without_focus_product(spark):
    df = observations(
        spark,
        {"run_id": 1, "price_product": 100},
        {"run_id": 1, "price_product": 10, "product_id": "other"},
        {"run_id": 2, "price_product": 100, "restaurant_available": False},
        {"run_id": 2, "price_product": 10, "product_id": "other"},
    )
    result = charts.fee_breakdown(df, table(spark, "platforms", {}), by=["run_id"])
    assert values(result, "run_id", "avg_price", "stacked_total") == [
        (1, 100, None),
        (2, 10, None),
    ]


def test_heatmap_marks_empty_cells_and_drops_empty_rows(spark):
    labels = [{"zone_type": name, "zone_label": name} for name in ("popular", "mid")]
    zones = table(spark, "zone_types", *labels)
    df = observations(
        spark,
        {"final_price_total": 100.5},
        {"final_price_total": 200, "platform": "rival_b"},
        {"final_price_total": 999, "zone_type": "unlabelled"},
        {"zone_type": "mid"},
    )
    (row,) = charts.total_cost_heatmap(df, zones).collect()
    assert (row.own_text, row.rival_a_text, row.rival_b_text) == ("$101", "N/D", "$200")
    assert (row.scale_min, row.scale_max) == pytest.approx((95.475, 210))


def test_sorts_listed_cities_first_then_by_code_point(spark, as_if_huge):
    towns = [f"Town {n:03}" for n in range(100)]
    df = observations(
        spark, *({"city": city} for city in ["alfa", "Zeta", "Beta", None, *towns])
    )
    listed_cities = table(spark, "listed_cities", {"city": "Zeta"}, {"city": "Absent"})
    result = charts.eta_by_city(df, table(spark, "platforms", {}), listed_cities)
    assert values(result, "city_rank", "city") == [
        *enumerate(["Zeta", "Beta", *towns, "alfa"], 1)
    ]


def test_briefing_computes_gaps_from_rounded_metrics(spark):
    rows = [{"discounts_active": ["x"] * n} for n in (1, 1, 0)]
    rows += [{"discounts_active": ["x"] * n, "platform": "pilot"} for n in (1, 0, 0)]
    result = comparisons.findings(observations(spark, *rows)).where(
        "finding = 'promo_intensity'"
    )
    assert values(result, "platform", "figure", "own_gap") == [
        ("own", 0.7, 0),
        ("pilot", 0.3, 0.4),
    ]


def test_box_plot_statistics(spark):
    df = observations(
        spark, *({"price_product": price} for price in (2, 4, 4, 4, 5, 5, 7, 9))
    )
    result = overview.focus_price_distribution(df, table(spark, "platforms", {}))
    assert values(result) == [("own", 8, 2, 4, 4.5, 5.5, 9, 5, 2)]


@pytest.mark.parametrize("has_labels", [True, False])
def test_folder_reports_list_folders_without_records(spark, tmp_path, has_labels):
    files = [
        {"folder": "sound", "file_name": "own.json", "body": '[{"platform": "own"}]'},
        {"folder": "empty", "file_name": "own.json", "body": "[]"},
        {"folder": "logs", "file_name": "run.log"},
    ]
    folder = write_folder(tmp_path, snapshot_files=files)
    if not has_labels:
        (tmp_path / "platforms.parquet").unlink()
    queries.report_from_snapshots(spark, folder, str(tmp_path))
    assert {(tmp_path / chart).exists() for chart in CHARTS} == {has_labels}
    empty_folders = StoredTable(spark, f"{tmp_path}/folders_without_records").read()
    assert values(empty_folders) == [("empty",), ("logs",)]
    findings = StoredTable(spark, f"{tmp_path}/competitor_findings").read()
    assert values(findings, "folder", "finding_rank") == [
        ("sound", n) for n in range(1, 6)
    ]


def test_folder_headers_count_records_without_platform_and_list_skipped_files(
    spark, tmp_path
):
    # The malformed file bodies are synthetic.
    body = '[{"platform": "own", "restaurant_available": true}, {"address_id": "a", "city": ""}]'
    files = [{"file_name": "own.json", "body": body}]
    files += [{"folder": "broken", "file_name": "b.json", "body": ""}]
    files += [{"folder": "broken", "file_name": "B.json"}]
    folder = write_folder(tmp_path / "data", snapshot_files=files, platforms=[{}])
    assert values(queries.publish_folder_reports(spark, folder, str(tmp_path))) == [
        ("broken", 0, 0, 0, 0, [], [0] * 7, ["B.json", "b.json"]),
        ("team", 2, 1, 1, 1, ["Own"], [0, 0, 0, 0, 0, 1, 0], []),
    ]


def test_oversampled_address_biases_finding_but_not_its_confidence(spark):
    own_fees = {"probed": [50] * 20, "b": [20], "c": [20]}
    rows = [
        {"address_id": address, "platform": platform, "delivery_fee": fee}
        for address, fees in own_fees.items()
        for own_fee in fees
        for platform, fee in (("own", own_fee), ("rival_b", 30))
    ]
    df = table(spark, "observations", *rows, {"address_id": "d", "delivery_fee": 99})
    assert competitor_findings(df).first().gap > 30
    fee_gap = compute_finding_confidence(df).first()
    assert fee_gap[2:] == (3, 0, pytest.approx(19.6), False)
