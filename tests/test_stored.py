"""Tests for stored table failure recovery and idempotency, and the shared checkpoint directory."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offerlens import session
from offerlens.operators.components import connected_components
from offerlens.sources import folders, keyed_log, stored
from offerlens.sources.keyed_log import KeyedLog
from offerlens.sources.stored import StoredTable
from tests.support import at, values


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_col = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).select(failing_col.alias("id")))
    assert values(table.read()) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert values(table.read()) == [(0,)]


def test_version_without_commit_marker_is_not_read_or_reused(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    partial_file = tmp_path / "edition=000000002" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("made up: half a file")
    assert values(table.read()) == [(0,)]
    assert table.replace(spark.range(3)).count() == table.read().count() == 3
    assert partial_file.exists()


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PATCHES", 2)
    table = StoredTable(spark, str(tmp_path), keys=["id"])
    expected = {}
    for batch_id in range(6):
        table.upsert(
            spark.range(batch_id, batch_id + 3).withColumn("load", F.lit(batch_id))
        )
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert values(table.read()) == sorted(expected.items())
    assert len(table.editions.complete()) == 2


def test_upserted_table_is_readable_without_specifying_keys(spark, tmp_path):
    for batch_id in range(2):
        batch_df = spark.range(batch_id, batch_id + 2).select(
            F.lit(batch_id).alias("load"), "id"
        )
        StoredTable(spark, str(tmp_path), keys=["id"]).upsert(batch_df)
    assert values(StoredTable(spark, str(tmp_path)).read()) == [(0, 0), (1, 1), (1, 2)]


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


@pytest.fixture
def log(spark, tmp_path):
    return KeyedLog(spark, str(tmp_path), make_events(spark).schema, ["id"], "seen_at")


def make_events(spark, *rows):
    return spark.createDataFrame(rows, "id int, seen_at timestamp_ntz, note string")


@pytest.mark.parametrize("large", [False, True])
def test_log_keeps_first_row_per_key(spark, log, request, large):
    if large:
        request.getfixturevalue("as_if_huge")
    first_df = make_events(spark, (1, at(0), "first"), (1, at(0), "first"))
    for batch_df in (
        first_df,
        first_df,
        make_events(spark, (1, at(0), "second"), (2, at(0), "second")),
    ):
        log.insert_new(batch_df)
    assert values(log.read(), "id", "note") == [(1, "first"), (2, "second")]


def test_reading_log_by_date_prunes_week_partitions(spark, log):
    assert log.read().isEmpty()
    log.insert_new(
        make_events(spark, *((day, at(day, 23), "") for day in (0, 6, 7, 8, 30)))
    )
    day_df = log.read_days([at(7).date()])
    assert values(day_df, "id") == [(7,)]
    assert all("week=2025-03-10" in file for file in day_df.inputFiles())
    assert values(log.read_since(at(8).date()), "id") == [(8,), (30,)]


def test_compaction_limits_number_of_directories_read(spark, log, monkeypatch):
    monkeypatch.setattr(keyed_log, "FAN_IN", 3)
    dir_counts = []
    for event_id in range(11):
        log.insert_new(
            make_events(spark, (0, at(0), ""), (event_id, at(0, event_id), ""))
        )
        dir_counts.append(
            len({file.rpartition("/")[0] for file in log.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert values(log.read(), "id") == [(event_id,) for event_id in range(11)]


def test_interrupted_compaction_keeps_committed_rows_visible(spark, log, monkeypatch):
    monkeypatch.setattr(keyed_log, "FAN_IN", 2)
    log.insert_new(make_events(spark, (1, at(0), "")))
    with monkeypatch.context() as patched:
        patched.setattr(folders, "mark_complete", lambda spark, pattern: None)
        log.insert_new(make_events(spark, (2, at(0), "")))
    assert values(log.read(), "id") == [(1,)]
    log.insert_new(make_events(spark, (2, at(0), "")))
    assert values(log.read(), "id") == [(1,), (2,)]


def test_retry_completes_partially_committed_insert(spark, log, monkeypatch):
    events_df = make_events(spark, (1, at(0), ""), (2, at(7), ""))
    mark_complete = folders.mark_complete

    def commit_first_week_then_fail(spark, pattern):
        mark_complete(spark, pattern.replace("week=*", "week=2025-03-03"))
        raise OSError("made-up stop")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(folders, "mark_complete", commit_first_week_then_fail)
        log.insert_new(events_df)
    assert values(log.read(), "id") == [(1,)]
    log.insert_new(events_df)
    assert values(log.read(), "id") == [(1,), (2,)]


def test_staged_files_from_killed_insert_are_ignored(spark, log, tmp_path):
    events_df = make_events(spark, (1, at(0), ""))
    # Simulate staged task output, which Hadoop moves into place along with the next job's files.
    events_df.write.parquet(f"{tmp_path}/source")
    staging_dir = (
        tmp_path / "_temporary/0/task_1_0001_m_000000/week=2025-03-03/insert=killed"
    )
    shutil.copytree(
        tmp_path / "source", staging_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    log.insert_new(events_df)
    assert (tmp_path / "week=2025-03-03/insert=killed").exists()
    assert values(log.read()) == values(events_df)


def test_iterative_job_uses_shared_storage_instead_of_executor_cache(spark):
    edges_df = spark.range(9).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("peer")
    )
    components_df = connected_components(edges_df)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    assert {checkpoint_dir in file for file in components_df.inputFiles()} == {True}


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    assert session.new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)
