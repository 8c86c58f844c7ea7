"""Tests for record validation, quarantine and data quality checks."""

import pytest

from offerlens.quality import fields, gate, runs, signals
from offerlens.sources.stored import StoredTable
from tests.support import at, measuring_stages, table, values


def test_validation_quarantines_invalid_rows_without_data_loss(spark, tmp_path):
    invalid_row = {"price_product": 181, "delivery_fee": -1, "final_price_total": 180}
    df = table(
        spark,
        "observations",
        {"price_product": 70, "delivery_fee": 80, "estimated_delivery_min": 10},
        invalid_row,
        invalid_row | {"run_id": 2},
        invalid_row | {"restaurant_available": None},
        {"price_product": 999, "product_id": "other"},
        {"estimated_delivery_min": 71, "estimated_delivery_max": 70},
    )
    quarantined_df = gate.validate_and_quarantine(df, str(tmp_path))
    failed_rules = ["price_range", "fee_range", "total_covers_price"]
    assert values(quarantined_df, "run_id", "failed_rules") == [
        (2, failed_rules),
        (2, failed_rules),
        (6, ["eta_range", "eta_order"]),
    ]
    checked_df = StoredTable(spark, f"{tmp_path}/checked").read()
    assert values(checked_df, *df.columns) == values(df)
    assert values(checked_df.where("verdict = 'accepted'"), "run_id") == [
        (1,),
        (4,),
        (5,),
    ]
    failure_counts = dict(values(StoredTable(spark, f"{tmp_path}/failures").read()))
    assert failure_counts == dict.fromkeys(failed_rules, 2) | {
        "eta_range": 1,
        "eta_order": 1,
    }


def test_validation_raises_on_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="zone_type"):
        gate.validate_and_quarantine(
            table(spark, "observations").drop("zone_type"), str(tmp_path)
        )


def test_missing_column_counts_as_all_null(spark):
    addresses = table(spark, "addresses", {"city": ""}, {"address_id": "a2"}).drop(
        "zone"
    )
    result = fields.check_required_fields({"addresses": addresses})
    result = result.where("column_name in ('city', 'zone')")
    assert values(result) == [
        ("addresses", "city", True, 2, 1),
        ("addresses", "zone", False, 2, 2),
    ]


def test_duplicate_masks_missing_record_in_row_count_but_not_grid_check(spark):
    runs_df = table(spark, "runs", {"normalised": True})
    addresses = table(spark, "addresses", {}, {"address_id": "a2"})
    df = table(spark, "observations", {}, {"run_id": 1}, {"run_id": 7})
    assert values(runs.check_row_counts(runs_df, addresses, df)) == [
        (1, "own", 2, 2, 1, True)
    ]
    assert values(runs.find_grid_differences(runs_df, addresses, df)) == [
        (1, "own", "a2", "torre_doble", "missing"),
        (7, "own", "a1", "torre_doble", "unplanned"),
    ]


def test_price_equal_to_iqr_bound_is_not_an_outlier(spark):
    prices = [0.69, 1.0, 1.1, 1.2, 1.5]
    df = table(spark, "observations", *({"price_product": price} for price in prices))
    outliers = signals.find_price_outliers(df)
    assert values(outliers, "run_id", "low_fence", "high_fence") == [(1, 0.7, 1.5)]


def test_expectations_count_unavailable_rows_and_return_null_without_data(spark):
    free = {"platform": "rival_b", "city": "Miraluna", "delivery_fee": 0}
    df = table(
        spark,
        "observations",
        *[free] * 2,
        *[free | {"restaurant_available": False}] * 3,
    )
    assert values(signals.check_market_expectations(df)) == [
        ("own_free_rate", None, 0.3, None),
        ("rival_free_rate", 0.4, 0.4, False),
        ("suburban_fee_order", None, None, None),
    ]


def test_pacing_is_measured_per_platform_across_runs_and_midnight(spark):
    seconds_and_visits = [(-1, 1), (0.5, 2), (1, 3), (2.5, 1)]
    captures = [
        {"captured_at": at(1, seconds=s), "visit_id": v} for s, v in seconds_and_visits
    ]
    visits = table(spark, "visits", {}, {"run_id": 2}, {"platform": "pilot"})
    assert values(
        signals.check_request_pacing(table(spark, "captures", *captures), visits)
    ) == [
        ("own", at(0).date(), 1, 0, None),
        ("own", at(1).date(), 2, 1, 1.5),
        ("pilot", at(1).date(), 1, 0, None),
    ]


def test_validation_does_not_buffer_records_in_memory(spark, tmp_path):
    df = table(spark, "observations", *({"delivery_fee": n % 100} for n in range(1000)))
    with measuring_stages(spark) as stages:
        quarantined_df = gate.validate_and_quarantine(df, str(tmp_path))
    (write_stage,) = (stage for stage in stages if stage.outputRecords() == 1000)
    assert (write_stage.peakExecutionMemory(), quarantined_df.count()) == (0, 190)
