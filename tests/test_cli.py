"""End-to-end CLI tests, from JSON import to report publishing."""

import json

from offerlens import Tables, cli
from offerlens.sources.stored import StoredTable
from tests.support import values, write_folder


def test_imports_json_and_publishes_report(spark, tmp_path, capsys):
    offer = {
        "timestamp": "2026-01-02T09:00:00",
        "address_id": "a",
        "product_id": "taco",
    }
    offer |= {"city": "X", "restaurant_available": True, "scrape_status": "success"}
    files = {
        "addresses.json": [
            {"id": "a", "city": "X", "cp": "01219", "referencia": "Kiosco"}
        ],
        "products.json": [{"id": "taco", "name": "Taco", "restaurant": "R"}],
        "platforms.json": [
            {"platform": "mine", "platform_label": "Mine", "service_rate": 0.08}
        ],
        "saved/mine_1.json": [offer | {"platform": "mine", "price_product": 30.5}],
        "saved/theirs_1.json": [offer | {"platform": "theirs", "price_product": 28}],
        "data/market.json": {
            "own": "mine",
            "cheap_rival": "theirs",
            "focus_product": "taco",
        },
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps(content))
    data_dir = f"{tmp_path}/data"
    import_args = ["import", data_dir, "--snapshots", f"{tmp_path}/saved"]
    for name in ("addresses", "products", "platforms"):
        import_args += [f"--{name}", f"{tmp_path}/{name}.json"]

    assert cli.main(import_args) == 0
    addresses_df = Tables(spark, data_dir)["addresses"]
    assert values(addresses_df, "pos", "cp", "landmark") == [(1, "01219", "Kiosco")]
    assert cli.main(import_args) == 0
    assert Tables(spark, data_dir)["observations"].count() == 2
    (tmp_path / "addresses.json").write_text('[{"id": "another"}]')
    assert cli.main(import_args) == 1
    assert (
        cli.main(["publish_market_report", data_dir, "--output", f"{tmp_path}/report"])
        == 0
    )
    assert "[Mine, theirs]" in capsys.readouterr().out
    kpis_df = StoredTable(spark, f"{tmp_path}/report/kpi_by_platform").read()
    assert values(kpis_df, "platform", "focus_price") == [
        ("mine", 30.5),
        ("theirs", 28),
    ]


def test_passes_options_to_query_and_saves_result(spark, awkward_folder, tmp_path):
    args = [
        "stratified_address_sample",
        awkward_folder,
        "--share",
        "1",
        "--save",
        str(tmp_path),
    ]
    assert cli.main(args) == 0
    assert values(
        StoredTable(spark, str(tmp_path)).read().select("weight").distinct()
    ) == [(1,)]


def test_missing_table_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert cli.main(["kpi_by_platform", str(tmp_path)]) == 1
    assert "Table 'observations' not found" in caplog.text


def test_reports_unknown_market_setting(spark, tmp_path, caplog):
    (tmp_path / "market.json").write_text('{"focus": "taco"}')
    assert cli.main(["kpi_by_platform", write_folder(tmp_path)]) == 1
    assert "Unknown market settings: focus" in caplog.text


def test_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_query_registry())
