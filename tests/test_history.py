"""Tests for trends, timelines and incrementally maintained tables."""

import json

import pytest
from pyspark.sql import functions as F

from offerlens import Tables
from offerlens.definitions import load_sql_definitions
from offerlens.history import queries, timelines, trends
from offerlens.history.archive import ObservationHistory
from offerlens.history.maintained import CurrentOffers, DailyKpis
from offerlens.operators import newest
from offerlens.sources.keyed_log import KeyedLog
from tests.support import (
    assert_same_rows,
    at,
    measuring_stages,
    run_sql,
    table,
    values,
    make_wide_observations,
)


def test_reverted_price_starts_new_period(spark):
    prices = [100, None, 100, 90, 100]
    rows = [
        {"price_product": price, "observed_at": at(day)}
        for day, price in enumerate(prices)
    ]
    periods = timelines.build_price_periods(
        table(spark, "observations", *reversed(rows))
    )
    assert [row[3:] for row in values(periods)] == [
        (1, 100, None, at(0), at(3), 2),
        (2, 90, 100, at(3), at(4), 1),
        (3, 100, 90, at(4), None, 1),
    ]


def test_rival_as_of_join_uses_inclusive_fourteen_day_lookback(spark):
    timestamps = [at(1, seconds=-1), at(1), at(15), at(15, microseconds=1)]
    own_rows = [{"observed_at": ts, "final_price_total": 100} for ts in timestamps]
    rival_rows = [
        {"platform": "rival_a", "observed_at": at(1), "final_price_total": total}
        for total in (80, 90)
    ]
    result = timelines.rival_offers_as_of(
        table(spark, "observations", *own_rows, *rival_rows)
    )
    gaps = values(result.where("rival = 'rival_a'"), "run_id", "gap")
    assert gaps == [(1, None), (2, 10), (3, 10), (4, None)]


def test_unavailability_periods_ignore_error_records(spark):
    states = [False, "error", False, True, False]
    rows = [
        {"observed_at": at(day)}
        | (
            {"scrape_status": state}
            if state == "error"
            else {"restaurant_available": state}
        )
        for day, state in enumerate(states)
    ]
    periods = timelines.unavailability_spells(table(spark, "observations", *rows))
    assert [row[3:] for row in values(periods)] == [
        (1, at(0), at(2), 2, at(3)),
        (2, at(4), at(4), 1, None),
    ]


def test_week_over_week_change_requires_consecutive_weeks(spark):
    fees = [(6, 20), (7, 25), (21, 9)]
    rows = [{"observed_at": at(day), "delivery_fee": fee} for day, fee in fees]
    weekly_df = trends.weekly_trends(table(spark, "observations", *rows))
    assert [row[1] for row in values(weekly_df, "week_start", "fee_change_pct")] == [
        None,
        25,
        None,
    ]


def test_fee_drop_of_exactly_twenty_percent_triggers_alert(spark):
    fees = [(0, 99), (1, 0.35), (15, 0.28), (30, 0)]
    rows = [
        {"platform": "pilot", "observed_at": at(day), "delivery_fee": f}
        for day, f in fees
    ]
    drops = trends.detect_zone_fee_drops(table(spark, "observations", *rows))
    alerts = values(drops, "obs_date", "drop_pct")
    assert alerts[1:] == [(at(15).date(), pytest.approx(20))]


def test_current_offers_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_folder, tmp_path
):
    observations = Tables(spark, awkward_folder)["observations"]
    offers = CurrentOffers(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1, 0):
        result = offers.apply(observations.where(F.col("run_id") % 3 == batch_id))
    assert_same_rows(
        result, run_sql(awkward_folder, load_sql_definitions()["upsert_current_offers"])
    )


def test_refresh_writes_only_affected_dates_and_is_idempotent(spark, tmp_path):
    shared_row = {"run_id": 1, "delivery_fee": 10}
    initial_df = table(
        spark, "observations", shared_row, {"observed_at": at(1), "delivery_fee": 5}
    )
    batch_df = table(
        spark, "observations", shared_row, {"run_id": 3, "delivery_fee": 20}
    )
    daily_kpis = DailyKpis(spark, str(tmp_path))
    daily_kpis.start(initial_df)
    for _ in range(2):
        result = daily_kpis.refresh(batch_df, initial_df.union(batch_df))
        assert values(result, "obs_date", "n_records", "avg_fee", "refreshed") == [
            (at(0).date(), 2, 15, True),
            (at(1).date(), 1, 5, False),
        ]
    patches = spark.read.parquet(*map(str, tmp_path.glob("*-patches/*")))
    assert values(patches.select("obs_date").distinct()) == [(at(0).date(),)]


@pytest.mark.parametrize("name", ["upsert_current_offers", "refresh_daily_kpis"])
def test_rerun_applies_batch_to_existing_table(spark, awkward_folder, tmp_path, name):
    for _ in range(2):
        result = getattr(queries, name)(spark, awkward_folder, str(tmp_path))
    assert_same_rows(result, run_sql(awkward_folder, load_sql_definitions()[name]))
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 3


def test_merge_snapshots_inserts_only_new_records(spark, tmp_path):
    offer = {
        "platform": "own",
        "address_id": "a1",
        "product_id": "torre_doble",
        "price_product": 1,
    }
    records = [
        offer | {"timestamp": ts}
        for ts in (at(0).isoformat(), at(0, 1).isoformat(), "?")
    ]
    body = json.dumps(records)
    duplicate_files = [
        {"file_name": name, "body": body} for name in ("a.json", "b.json")
    ]
    files = table(spark, "snapshot_files", *duplicate_files)
    history = ObservationHistory(spark, str(tmp_path))
    for _ in range(2):
        history.add_observations(table(spark, "observations", {"price_product": 100}))
        assert values(history.merge_snapshots(files)) == [
            ("own", at(0).date(), 1, 1, 1, 2)
        ]
        stored_rows = values(history.log.read(), "observed_at", "price_product")
        assert stored_rows == [(at(0), 100), (at(0, 1), 1)]
        assert values(history.quarantine.read(), "file_name", "missing_fields") == [
            ("a.json", ["observed_at"]),
            ("b.json", ["observed_at"]),
        ]


def test_merge_snapshots_handles_sentinel_timestamps(spark, tmp_path):
    offer = {"platform": "own", "address_id": "a1", "product_id": "torre_doble"}
    timestamps = [
        "0000-01-01T00:00:00",
        "0001-01-01T00:00:00",
        "1582-10-10",
        "9999-12-31T23:59:59",
    ]
    body = json.dumps([offer | {"timestamp": ts} for ts in timestamps])
    files = table(spark, "snapshot_files", {"file_name": "a.json", "body": body})
    history = ObservationHistory(spark, str(tmp_path))
    for _ in range(2):
        merge_stats = history.merge_snapshots(files)
        assert values(merge_stats, F.year("obs_date"), "n_after") == [
            (1, 1),
            (1582, 1),
            (9999, 1),
        ]


def test_price_response_requires_recent_same_direction_change_in_another_run(spark):
    prices = {
        "own": {0: 100, 1: 110, 10: 90, 30: 95},
        "rival_a": {0: 100, 3: 105, 4: 101, 18: 80, 30: 85},
    }
    rows = [
        {
            "platform": platform,
            "run_id": day,
            "observed_at": at(day),
            "price_product": price,
        }
        for platform, prices_by_day in prices.items()
        for day, price in prices_by_day.items()
    ]
    responses = timelines.price_change_responses(
        table(spark, "observations", *rows, *rows)
    )
    assert values(responses.where("leader = 'own'")) == [
        ("rival_a", "own", "cut", 2, 0, None),
        ("rival_a", "own", "rise", 2, 1, 48),
    ]


@pytest.mark.parametrize("minutes", [-1, 1])
def test_price_response_matches_earlier_change_regardless_of_visit_order_in_run(
    spark, minutes
):
    own_prices = [(0, at(0), 100), (1, at(1), 110), (2, at(2, minutes=minutes), 120)]
    rival_prices = [(0, at(0), 100), (2, at(2), 105)]
    rows = [
        {
            "platform": platform,
            "run_id": run_id,
            "observed_at": ts,
            "price_product": price,
        }
        for platform, observations in (("own", own_prices), ("rival_a", rival_prices))
        for run_id, ts, price in observations
    ]
    responses = timelines.price_change_responses(table(spark, "observations", *rows))
    assert values(responses.where("leader = 'own'")) == [
        ("rival_a", "own", "rise", 1, 1, 24)
    ]


def test_seeded_history_skips_rows_before_high_water_mark(spark, tmp_path, monkeypatch):
    rows = [{"observed_at": at(day), "loaded_at": at(day)} for day in range(5)]
    history = ObservationHistory(spark, str(tmp_path))
    captured_batches = []
    history.add_observations(table(spark, "observations", *rows[:4]))
    monkeypatch.setattr(
        KeyedLog, "insert_new", lambda log, df: captured_batches.append(df)
    )
    history.add_observations(table(spark, "observations", *rows))
    assert values(captured_batches[0], "run_id") == [(4,), (5,)]


def test_large_merge_shuffles_only_duplicate_records(spark, tmp_path, as_if_huge):
    rows = make_wide_observations(1000)
    history = ObservationHistory(spark, str(tmp_path))
    offer = {"platform": "own", "address_id": "a1", "product_id": "torre_doble"}
    records = [
        offer
        | {
            "timestamp": row["observed_at"].isoformat(),
            "full_address": row["full_address"],
        }
        for row in rows[595:] + rows[-5:]
    ]
    files = table(
        spark, "snapshot_files", {"file_name": "own.json", "body": json.dumps(records)}
    )
    with measuring_stages(spark) as stages:
        history.add_observations(table(spark, "observations", *rows[:600], *rows[:5]))
        merge_stats = history.merge_snapshots(files)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 400_000
    assert values(merge_stats.groupBy().sum()) == [(600, 5, 400, 1000)]


def test_large_offer_batch_is_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(newest, "ROWS_PER_SORT", 50)
    rows = [
        {"address_id": f"a{n % 300}", "observed_at": at(minutes=n)} for n in range(600)
    ]
    rows += [
        {"address_id": "busy", "observed_at": at(minutes=n // 2)} for n in range(400)
    ]
    with measuring_stages(spark) as stages:
        offers = CurrentOffers(spark, str(tmp_path)).apply(
            table(spark, "observations", *rows)
        )
    (write_stage,) = (stage for stage in stages if stage.outputRecords())
    assert write_stage.numTasks() == 20 and write_stage.shuffleReadRecords() <= 620
    expected = {row["address_id"]: run_id for run_id, row in enumerate(rows, start=1)}
    assert values(offers, "address_id", "run_id") == sorted(expected.items())
