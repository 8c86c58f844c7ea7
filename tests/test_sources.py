"""Tests for configuration files, snapshots and exports. The malformed files are synthetic."""

import csv
import gzip
import json
import os
import random
from datetime import timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offerlens.functions.json_text import parse_object_array
from offerlens.session import session_settings
from offerlens.sources import config_files, exports, queries, snapshots
from tests.support import (
    at,
    measuring_stages,
    table,
    values,
    make_wide_observations,
    write_folder,
)

SPECIAL_CHARACTERS = ",;\"'\\\n\r\t #[]{}ñ🔥\x00\x85\ufeffa"


def make_edge_case_texts(count):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(1, 6)))
        for _ in range(count)
    ]
    return [*texts, '""', "null", "\r\n", "x" * 50_000]


def test_parse_object_array_accepts_only_json_arrays_of_objects(spark):
    valid = json.dumps(
        [{"a": 'x"é', "b": [1.5, None, {"c": True}]}, {}, {"a": -2e3}], indent=1
    )
    bodies = [valid[:end] for end in range(len(valid) + 1)]
    typos = ["", *'[]{},"\\x1']
    bodies += [
        valid[:n] + typo + valid[n + 1 :] for n in range(len(valid)) for typo in typos
    ]
    bodies += [valid + suffix for suffix in (" \n", "x", "]", ",[]", ",[]]", valid)]
    bodies += [
        "[]",
        "{}",
        "null",
        "[null]",
        "[[]]",
        "[1]",
        '["x"]',
        '[""]',
        '""',
        "[{'a': 1}]",
    ]
    bodies += ['[{}],[]],"x":[[]', '[]],"entries":[[{}]', "[{}],[{}]]}"]
    bodies += ['[{"a": 01234567890123456}]', '[{"a": "b\\": 1234567890123456789,"}]']

    def get_expected_size(body):
        try:
            parsed = json.loads(body)
        except ValueError:
            return None
        is_valid = isinstance(parsed, list) and all(isinstance(e, dict) for e in parsed)
        return len(parsed) if is_valid else None

    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    actual = dict(
        df.select(
            "body", F.array_size(parse_object_array(F.col("body"), ["a"]))
        ).collect()
    )
    assert actual == {body: get_expected_size(body) for body in bodies}


def test_invalid_field_becomes_null_without_dropping_record(spark):
    records = [
        {
            "timestamp": "2025-03-09T02:30:00.000001",
            "price_product": 2.675,
            "extra": {"x": 1},
        },
        {
            "timestamp": "2025-03-09T02:30:00Z",
            "price_product": "n/a",
            "estimated_delivery_min": 25.0,
        },
        {
            "timestamp": "2025",
            "price_product": [1],
            "estimated_delivery_min": 25.5,
            "city": "",
        },
    ]
    files_df = table(
        spark, "snapshot_files", {"file_name": "own.json", "body": json.dumps(records)}
    )
    columns = [
        "record_pos",
        "observed_at",
        "price_product",
        "estimated_delivery_min",
        "city",
    ]
    assert values(snapshots.load_latest_records(files_df), *columns) == [
        (1, at(6, 2, minutes=30, microseconds=1), Decimal("2.68"), None, None),
        (2, None, None, 25, None),
        (3, None, None, None, ""),
    ]


def test_amounts_keep_precision_and_numbers_with_suffixes_become_null(spark):
    body = """[{"price_product": 1234567890123456.78, "estimated_delivery_min": "12d"},
               {"price_product": 1.00499999999999999999, "estimated_delivery_min": "12"},
               {"price_product": "1f", "estimated_delivery_min": 1.2e1}]"""
    files_df = table(spark, "snapshot_files", {"file_name": "own.json", "body": body})
    columns = ["record_pos", "price_product", "estimated_delivery_min"]
    assert values(snapshots.load_latest_records(files_df), *columns) == [
        (1, Decimal("1234567890123456.78"), None),
        (2, 1, 12),
        (3, None, 12),
    ]


def test_file_modification_time_uses_market_time_zone(spark, tmp_path):
    (tmp_path / "own.json").write_text("[]")
    os.utime(
        tmp_path / "own.json", (0, at(0, 12).replace(tzinfo=timezone.utc).timestamp())
    )
    for time_zone, hour in [("UTC", 12), ("America/Mexico_City", 6)]:
        files_df = snapshots.read_snapshot_folders(
            spark, str(tmp_path), time_zone=time_zone
        )
        assert values(files_df, "written_at") == [(at(0, hour),)]


def test_all_skipped_files_are_reported_and_logged(spark, caplog):
    names = [f"broken_{i}.json" for i in range(9)]
    files_df = table(spark, "snapshot_files", *({"file_name": name} for name in names))
    assert values(snapshots.load_records(files_df).skipped_files) == [
        ("team", name) for name in names
    ]
    assert all(f"Skipped team/{name}" in caplog.text for name in names)


def test_latest_combined_file_takes_precedence_even_if_malformed(
    spark, tmp_path, caplog
):
    files = {
        "a/combined_2026-01-01_10-00.json": "[{}]",
        "a/combined_2026-01-02_09-00.json": "[{}]",
        "a/own_2026-01-03_09-00.json": "[{}]",
        "b/own_1.json": "[{}]",
        "b/own_1 (copia).json": "[{}]",
        "b/rival_a_1.json": "[{",
        "b/deeper/combined_9.json": "[{}]",
        "c/combined_1.json": "[{}]",
        "c/combined_2.json": "[{",
        "d/combined_1.json": "[{}]",
        "d/combined_2.json": "",
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    records_df = snapshots.load_latest_records(
        snapshots.read_snapshot_folders(spark, f"{tmp_path}/*")
    )
    assert values(records_df, "file_name") == [
        ("combined_2026-01-02_09-00.json",),
        ("own_1 (copia).json",),
        ("own_1.json",),
    ]
    assert "Skipped 3 unreadable" in caplog.text


def test_load_raises_when_there_are_no_records(spark):
    files_df = table(spark, "snapshot_files", {"file_name": "own.json", "body": "[]"})
    with pytest.raises(ValueError, match="No snapshot records"):
        snapshots.load_latest_records(files_df)


def test_address_lists_round_trip(spark, tmp_path):
    rows = [
        {
            "address_id": f"a{n}",
            "list_id": n % 3 - 1,
            "pos": -n,
            "full_address": text,
            "lat": n / 7,
        }
        for n, text in enumerate(make_edge_case_texts(200))
    ]
    addresses_df = table(spark, "addresses", *rows)
    output_dir = config_files.write_address_lists(addresses_df, str(tmp_path))
    loaded_df = config_files.read_address_lists(spark, output_dir)
    assert values(loaded_df, *addresses_df.drop("pos").columns) == values(
        addresses_df.drop("pos")
    )

    (file,) = tmp_path.glob("*/list_id=0/part-*")
    written_ids = [entry["address_id"] for entry in json.loads(file.read_bytes())]
    assert written_ids == [
        row["address_id"] for row in reversed(rows) if row["list_id"] == 0
    ]
    assert values(loaded_df.where("list_id = 0"), "file_pos", "address_id") == [
        *enumerate(written_ids, 1)
    ]


def test_product_catalog_accepts_key_aliases_and_defaults_search_terms(spark, tmp_path):
    entries = [
        {
            "id": "b",
            "name": "Bola",
            "restaurant": "R",
            "category": "",
            "reference_price_mxn": 95,
        },
        {
            "product_id": "a",
            "product_name": "Aro",
            "restaurant": "R",
            "search_terms": [],
        },
    ]
    (tmp_path / "products.json").write_text(json.dumps(entries))
    catalog_df = config_files.read_product_catalog(spark, f"{tmp_path}/products.json")
    assert values(
        catalog_df, "file_pos", "product_id", "search_terms", "missing_fields"
    ) == [
        (1, "b", ["Bola"], []),
        (2, "a", [], ["category", "reference_price_mxn"]),
    ]


def test_missing_or_malformed_config_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Address list"):
        config_files.read_address_lists(spark, f"{tmp_path}/addresses.json")
    for body, error in [('[{"id": "a"', PySparkException), ("", ValueError)]:
        (tmp_path / "products.json").write_text(body)
        with pytest.raises(error, match="not a JSON array"):
            config_files.read_product_catalog(spark, f"{tmp_path}/products.json")


def test_empty_address_file_in_subdirectory_raises(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "south.json").write_text('[{"id": "a"}]')
    (tmp_path / "north" / "a list.json").touch()
    with pytest.raises(ValueError, match="north/a list.json"):
        config_files.read_address_lists(spark, str(tmp_path))


@pytest.mark.parametrize(
    "export", [queries.export_platform_json, queries.export_combined_csv]
)
def test_exports_are_lossless_and_reruns_add_no_duplicates(spark, tmp_path, export):
    rows = [
        {
            "full_address": text,
            "screenshot_path": text,
            "discounts_active": [text, None, ""],
        }
        for text in make_edge_case_texts(2000)
    ]
    timestamp = at(6, 2, microseconds=1)
    rows.append(
        {"discounts_active": None, "observed_at": timestamp, "platform": "a/=%"}
    )
    input_dir = write_folder(tmp_path / "data", observations=rows)
    export(spark, input_dir, str(tmp_path))
    exported_df = export(spark, input_dir, str(tmp_path))
    assert values(exported_df) == values(table(spark, "observations", *rows))


def test_csv_is_readable_by_other_tools(spark, tmp_path):
    row = {
        "full_address": ' a,"b"\\\nc ',
        "discounts_active": ['2x1 "hoy"'],
        "delivery_fee": 5,
    }
    exports.write_csv(table(spark, "observations", row).coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*/*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        (record,) = csv.DictReader(csv_file)
    assert (record["full_address"], record["delivery_fee"]) == (
        row["full_address"],
        "5.00",
    )
    assert json.loads(record["discounts_active"]) == row["discounts_active"]


def test_json_export_is_partitioned_by_platform_and_load_date(spark, tmp_path):
    rows = [
        {},
        {"loaded_at": at(days=1)},
        {"platform": "rival_a", "loaded_at": at(days=1)},
    ]
    queries.export_platform_json(
        spark, write_folder(tmp_path, observations=rows), str(tmp_path)
    )
    (file,) = tmp_path.glob(
        "platform_json/*/platform_key=own/load_date=2025-03-04/*.json"
    )
    record = json.loads(file.read_bytes())
    assert (record["run_id"], record["platform"], record["error_message"]) == (
        2,
        "own",
        None,
    )


def test_large_json_export_is_gzipped_without_sorting(spark, tmp_path):
    rows = [
        row | {"loaded_at": at(row["run_id"] % 3)}
        for row in make_wide_observations(1500)
    ]
    input_dir = write_folder(tmp_path / "data", observations=rows)
    with measuring_stages(spark) as stages:
        exported_df = queries.export_platform_json(spark, input_dir, str(tmp_path))
    assert not any(stage.peakExecutionMemory() for stage in stages)
    assert values(exported_df) == values(table(spark, "observations", *rows))
    for export in ("platform_json", "combined_json"):
        contents = [
            gzip.decompress(file.read_bytes())
            for file in (tmp_path / export).rglob("*.gz")
        ]
        records = map(json.loads, b"".join(contents).splitlines())
        assert sorted(record["run_id"] for record in records) == list(range(1500))


def test_large_csv_export_is_gzipped_unless_compression_is_disabled(spark, tmp_path):
    rows = [
        *make_wide_observations(1500),
        *({"full_address": text} for text in make_edge_case_texts(500)),
    ]
    input_dir = write_folder(tmp_path / "data", observations=rows)
    exported_df = queries.export_combined_csv(spark, input_dir, str(tmp_path))
    assert values(exported_df) == values(table(spark, "observations", *rows))
    with session_settings(spark, {exports.COMPRESSION_SETTING: "none"}):
        queries.export_combined_csv(spark, input_dir, str(tmp_path))
    (gzip_file,), (csv_file,) = tmp_path.rglob("*.csv.gz"), tmp_path.rglob("*.csv")
    assert gzip.decompress(gzip_file.read_bytes()) == csv_file.read_bytes()
