"""Test that streaming matches batch results regardless of arrival order, restarts and replays."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offerlens import Tables
from offerlens.definitions import load_sql_definitions
from offerlens.session import session_settings
from offerlens.sources.keyed_log import KeyedLog
from offerlens.sources.stored import VersionedDirectory
from offerlens.streaming import queries
from offerlens.streaming.ingest import ObservationDeduplicator, SnapshotIngest
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    counting_rows_read,
    measuring_stages,
    run_sql,
    values,
    make_wide_observations,
)

SOURCES = {
    "stream_dedupe_observations": "observations",
    "stream_rolling_kpis": "observations",
    "stream_fee_drop_alerts": "observations",
    "stream_rival_undercuts": "observations",
    "stream_collection_health": "visits",
    "stream_snapshot_ingest": "snapshot_files",
}


def append_input_file(input_dir, table_name, rows):
    """Write `rows` as a new Parquet file in the table's streaming source directory."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def split_into_random_batches(input_dir, table_name, n_batches):
    rows = pq.read_table(f"{input_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    return [rows.take(shuffled_indices[i::n_batches]) for i in range(n_batches)]


@pytest.mark.parametrize("name", SOURCES)
def test_matches_batch_with_out_of_order_input_and_restarts(
    spark, awkward_folder, tmp_path, name
):
    query = getattr(queries, name)
    output_dir = f"{tmp_path}/out"
    for batch in split_into_random_batches(awkward_folder, SOURCES[name], 3):
        append_input_file(tmp_path, SOURCES[name], batch)
        query(spark, str(tmp_path), output_dir)
    result_df = query(spark, str(tmp_path), output_dir)
    assert_same_rows(result_df, run_sql(awkward_folder, load_sql_definitions()[name]))


@pytest.mark.parametrize(
    "name, writes_before_stop",
    [(name, 1) for name in list(SOURCES)[:5]]
    + [(name, 2) for name in list(SOURCES)[2:5]],
)
def test_recovers_from_failure_between_write_and_batch_commit(
    spark, awkward_folder, tmp_path, monkeypatch, name, writes_before_stop
):
    query = getattr(queries, name)
    output_dir = f"{tmp_path}/out"
    first_batch, second_batch = split_into_random_batches(
        awkward_folder, SOURCES[name], 2
    )
    append_input_file(tmp_path, SOURCES[name], first_batch)
    query(spark, str(tmp_path), output_dir)

    write_counter = itertools.count(1)

    def inject_failure_after(write_fn):
        def wrapper(*args):
            result = write_fn(*args)
            if next(write_counter) == writes_before_stop:
                raise OSError("made-up stop")
            return result

        return wrapper

    append_input_file(tmp_path, SOURCES[name], second_batch)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(
            VersionedDirectory, "add", inject_failure_after(VersionedDirectory.add)
        )
        patched.setattr(
            KeyedLog, "insert_new", inject_failure_after(KeyedLog.insert_new)
        )
        query(spark, str(tmp_path), output_dir)
    result_df = query(spark, str(tmp_path), output_dir)
    assert_same_rows(result_df, run_sql(awkward_folder, load_sql_definitions()[name]))


def test_window_sums_survive_compaction_without_state_store(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("offerlens.sources.stored.MAX_PATCHES", 1)
    for batch in split_into_random_batches(awkward_folder, "observations", 4):
        append_input_file(tmp_path, "observations", batch)
        windows_df = queries.stream_rolling_kpis(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(
        windows_df,
        run_sql(awkward_folder, load_sql_definitions()["stream_rolling_kpis"]),
    )
    assert (
        len(VersionedDirectory(spark, f"{tmp_path}/out/rolling_kpis").complete()) == 2
    )
    assert not (tmp_path / "out/progress/state").exists()


def test_batch_rewrites_only_affected_health_windows(spark, tmp_path):
    for visits in ({1: 0, 2: 30, 3: 60}, {4: 35}):
        rows = [
            {"visit_id": key, "visited_at": at(minutes=n)} for key, n in visits.items()
        ]
        append_input_file(tmp_path, "visits", make_arrow_table("visits", rows))
        queries.stream_collection_health(spark, str(tmp_path), f"{tmp_path}/out")
    (patch_dir,) = tmp_path.glob("out/health/*-patches/*")
    assert values(spark.read.parquet(str(patch_dir)), "window_start", "n_visits") == [
        (at(0, 0.5), 2)
    ]


def test_single_offer_batch_avoids_full_scan(spark, tmp_path):
    def measure_rows_read(n_offers, day, fee):
        row = {
            "run_id": day,
            "platform": "pilot",
            "delivery_fee": fee,
            "observed_at": at(day),
        }
        rows = make_arrow_table("observations", [row]).take([0] * n_offers)
        col_index = rows.column_names.index("address_id")
        addresses = [list(map(str, range(n_offers)))]
        append_input_file(
            tmp_path,
            "observations",
            rows.set_column(col_index, "address_id", addresses),
        )
        with counting_rows_read(spark) as counts:
            queries.stream_fee_drop_alerts(spark, str(tmp_path), f"{tmp_path}/out")
        return sum(counts)

    # Use small Parquet pages to simulate a table that is much larger than its page size.
    with session_settings(spark, {"parquet.page.row.count.limit": "200"}):
        measure_rows_read(50_000, day=1, fee=30)
        assert measure_rows_read(1, day=2, fee=20) < 10_000
        # The cutoff advances past day 1, triggering a one-time scan of that day's observations.
        assert measure_rows_read(1, day=9, fee=15) >= 50_000
        assert measure_rows_read(1, day=10, fee=10) < 10_000
        assert measure_rows_read(1, day=3, fee=18) < 10_000
    alerts_df = queries.stream_fee_drop_alerts(spark, str(tmp_path), f"{tmp_path}/out")
    assert values(alerts_df, "run_id", "fee_drop") == [(2, 10), (3, 2), (9, 3), (10, 5)]


def test_out_of_order_observation_retracts_alert(spark, tmp_path):
    def run_batch(*observations):
        rows = [
            {
                "run_id": day,
                "platform": "pilot",
                "delivery_fee": fee,
                "observed_at": at(day),
            }
            for day, fee in observations
        ]
        append_input_file(
            tmp_path, "observations", make_arrow_table("observations", rows)
        )
        alerts_df = queries.stream_fee_drop_alerts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return values(alerts_df, "run_id", "fee_drop")

    assert run_batch((1, 30), (40, 20)) == [(40, 10)]
    assert run_batch((20, 15)) == [(20, 15)]
    assert run_batch((30, 25), (90, 19)) == [(20, 15), (40, 5), (90, 1)]
    assert run_batch((200, 19)) == [(20, 15), (40, 5), (90, 1)]
    assert run_batch((100, 50))[3:] == [(200, 31)]
    assert run_batch((199, 40))[3:] == [(199, 10), (200, 21)]


def test_fee_drop_alerts_avoid_full_log_scan_for_in_order_batches(
    spark, awkward_folder, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{awkward_folder}/observations.parquet").sort_by("loaded_at")
    for offset in range(0, len(rows), 700):
        if offset:
            monkeypatch.delattr(KeyedLog, "read", raising=False)
        append_input_file(tmp_path, "observations", rows.slice(offset, 700))
        alerts_df = queries.stream_fee_drop_alerts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(
        alerts_df,
        run_sql(awkward_folder, load_sql_definitions()["stream_fee_drop_alerts"]),
    )


def run_fee_drop_batch(spark, base_dir, rows):
    """Process `rows` as one batch of competitor observations and return all current alerts."""
    rows = [{"platform": "pilot"} | row for row in rows]
    append_input_file(base_dir, "observations", make_arrow_table("observations", rows))
    return queries.stream_fee_drop_alerts(spark, str(base_dir), f"{base_dir}/out")


def test_batch_rereads_its_observations_only_once(spark, tmp_path):
    rows = [{"address_id": str(n % 10), "delivery_fee": 5000 - n} for n in range(5000)]
    with counting_rows_read(spark) as counts:
        alerts_df = run_fee_drop_batch(spark, tmp_path, rows)
    assert sum(counts) < 3 * len(rows)
    assert values(alerts_df, "run_id", "fee_drop") == [
        (run_id, 10) for run_id in range(11, 5001)
    ]


def test_duplicates_and_rows_with_nulls_do_not_trigger_alerts(spark, tmp_path):
    fields = (
        "platform",
        "address_id",
        "product_id",
        "observed_at",
        "delivery_fee",
        "loaded_at",
    )
    valid_rows = [
        {"run_id": day, "observed_at": at(day), "delivery_fee": 9 - day}
        for day in (1, 2)
    ]
    rows = valid_rows + [row | {field: None} for field in fields for row in valid_rows]
    for _ in range(2):
        alerts_df = run_fee_drop_batch(spark, tmp_path, rows * 2)
        assert values(alerts_df, "run_id", "address_id", "fee_drop") == [(2, "a1", 1)]


def test_log_compaction_preserves_alerts_for_long_series(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr("offerlens.sources.keyed_log.FAN_IN", 2)
    rows = [
        {"run_id": n, "observed_at": at(minutes=n), "delivery_fee": n % 3}
        for n in range(200)
    ]
    for batch in (rows[::2], rows[1::2]):
        alerts_df = run_fee_drop_batch(spark, tmp_path, batch)
    assert values(alerts_df, "run_id", "fee_drop") == [(n, 2) for n in range(3, 200, 3)]


def test_undercut_pair_is_matched_across_midnight_and_batches(spark, tmp_path):
    own = {"observed_at": at(1, 1), "final_price_total": 100}
    rival = {"observed_at": at(0, 23), "final_price_total": 90, "platform": "pilot"}
    for row in (own, rival, own):
        append_input_file(
            tmp_path, "observations", make_arrow_table("observations", [row])
        )
        pairs_df = queries.stream_rival_undercuts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert values(pairs_df, "rival", "undercut") == [("pilot", 10)]


def test_unreadable_files_are_quarantined_in_full(spark, tmp_path):
    # The malformed file bodies are synthetic.
    malformed = {"cut.json": "[{}, {", "lost.json": None}
    bodies = {"own.json": "[{}, {}]", **malformed, "combined_.json": "x"}
    rows = [{"file_name": name, "body": body} for name, body in bodies.items()]
    append_input_file(
        tmp_path, "snapshot_files", make_arrow_table("snapshot_files", rows)
    )
    job = SnapshotIngest(
        Tables(spark, str(tmp_path)).stream("snapshot_files"), f"{tmp_path}/out"
    )
    assert values(job.catch_up(), "file_id", "record_pos") == [(1, 1), (1, 2)]
    assert values(job.quarantine(), "file_name", "body") == list(malformed.items())


def test_running_job_processes_files_in_separate_micro_batches(spark, tmp_path):
    for loaded_at in (at(1), at(1), at(1, seconds=1)):
        row = {"run_id": loaded_at.second, "loaded_at": loaded_at}
        append_input_file(
            tmp_path, "observations", make_arrow_table("observations", [row])
        )
    stream_df = Tables(spark, str(tmp_path)).stream("observations", max_batch_bytes=1)
    job = ObservationDeduplicator(stream_df, f"{tmp_path}/out")
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(tmp_path.glob("out/progress/commits/[0-9]"))) == 3
    assert values(job.result(), "run_id", "is_late") == [(0, False), (1, True)]


def test_large_batches_shuffle_only_duplicate_records(spark, tmp_path, as_if_huge):
    rows = make_wide_observations(1000)
    for batch in (rows[:600] + rows[:5], rows[595:] + rows[-5:]):
        append_input_file(
            tmp_path, "observations", make_arrow_table("observations", batch)
        )
        with measuring_stages(spark) as stages:
            result_df = queries.stream_dedupe_observations(
                spark, str(tmp_path), f"{tmp_path}/out"
            )
        assert sum(stage.shuffleWriteBytes() for stage in stages) < 200_000
    expected = [(row["run_id"], row["full_address"]) for row in rows]
    assert values(result_df, "run_id", "full_address") == expected
