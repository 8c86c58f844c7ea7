"""Tests for single-batch and incremental line deduplication."""

import pytest

from offerlens.llm.line_dedup import LineIndex, deduplicate_lines
from tests.llm.corpora import awkward, collect_by_id, documents
from tests.support import get_physical_plan


def brute_force_line_dedup(texts):
    first_doc_ids, result = {}, {}
    for doc_id in sorted(texts):
        lines, kept_lines = texts[doc_id].split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        result[doc_id] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return result


@pytest.mark.parametrize("n_batches", [1, 5])
def test_edge_cases_match_brute_force_for_any_batch_count(spark, n_batches):
    custom_texts = [
        "A shared line\na shared line\nnine char\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ",
        "\t a SHARED line\r\nnine char\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé\n",
        *(f"a shared line\nline number {n // 2}\na shared line" for n in range(30)),
    ]
    docs_df, texts = awkward(spark, custom_texts)
    actual = collect_by_id(
        deduplicate_lines(docs_df, n_batches=n_batches), "n_lines", "n_dropped", "text"
    )
    assert actual == brute_force_line_dedup(texts)
    assert actual[0][1] == 0 and actual[1] == (
        6,
        2,
        "nine char\nÉÉÉÉÉÉÉÉÉ\néééééééééé\n",
    )


def test_runs_are_compacted_by_level_and_batch_replay_is_idempotent(spark, tmp_path):
    def process_batch(batch_id):
        text = f"in every batch\nnew in batch {batch_id}\nnew in batch {max(batch_id - 1, 0)}"
        index = LineIndex(spark, str(tmp_path / "an index's folder"), fan_in=2)
        # Document IDs decrease, so only batch order can explain which document keeps a line.
        result_df = index.deduplicate(documents(spark, [(-batch_id, text)]), batch_id)
        return result_df.first().text, index

    assert process_batch(0)[0] == "in every batch\nnew in batch 0\nnew in batch 0"
    for batch_id in (1, 2, 3, 4, 2):
        deduplicated_text, index = process_batch(batch_id)
        assert deduplicated_text == f"new in batch {batch_id}"
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert index.read(index.runs()).count() == 6
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("lines_")
    ]

    older_df, newer_df = (index.bucketed(run).hint("merge") for run in index.runs())
    plan = get_physical_plan(newer_df.join(older_df, "hash", "left_anti"))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_ignores_incomplete_run_and_rejects_out_of_order_batch(spark, tmp_path):
    (tmp_path / "level0-batches5to5-buckets8-stopped").mkdir()
    index = LineIndex(spark, str(tmp_path))
    docs_df = documents(spark, [(1, "a line of some length")])
    assert index.deduplicate(docs_df, 5).first().n_dropped == 0
    with pytest.raises(ValueError, match="out of order"):
        index.deduplicate(docs_df, 4)
