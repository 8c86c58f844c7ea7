"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerlens.llm.corpus import read_table
from tests.llm.corpora import (
    awkward,
    collect_by_id,
    replace_random_words,
    make_random_text,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_each_stage_removes_expected_edge_case_rows(spark, folder, tmp_path):
    labelled_df = read_table(spark, folder, "documents").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    high_quality_toxic_df = labelled_df.where(
        "toxic = 1 AND quality = 1 AND lang = 'en'"
    )
    toxic_text = high_quality_toxic_df.orderBy(F.desc("n_chars")).first().text
    benchmark_text = read_table(spark, folder, "benchmark").first().text
    footer = "a footer that two pages share"
    custom_texts = [
        toxic_text,
        f"{make_random_text(1, 50)}\n{footer}",
        f"{make_random_text(2, 50)}\n{footer}",
        make_random_text(3, 300),
    ]
    custom_texts += [
        replace_random_words(custom_texts[3], 1, 2),
        f"{make_random_text(4, 30)} {benchmark_text}",
        f"{footer}\n ",
    ]
    docs_df, texts = awkward(spark, custom_texts)
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))

    remaining_ids = set(texts)
    expected_dtypes = docs_df.dtypes
    near_duplicate_ids = {4, *(doc_id for doc_id in texts if texts[doc_id] == "ONE")}
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{0}, {6}, near_duplicate_ids, {5}]
    ):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        remaining_ids = remaining_ids - removed_ids
        assert (
            docs_df.dtypes == expected_dtypes
            and collect_by_id(docs_df, "text").keys() == remaining_ids
        )
    actual = collect_by_id(docs_df, "text", "n_chars")
    assert actual[1][0] == custom_texts[1] and actual[2] == (
        make_random_text(2, 50),
        len(make_random_text(2, 50)),
    )
    assert actual[7] == (None, None)
    pieces_df = corpus_pipeline.pack_tokens(spark, docs_df, folder)
    assert (
        collect_by_id(pieces_df.where("start = 0"), "doc_tokens").keys()
        == remaining_ids
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    empty_df = read_table(spark, folder, "documents").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, folder).collect() == []


def test_pipeline_keeps_clean_documents_and_drops_toxic_ones(spark, folder):
    packed_docs = collect_by_id(
        corpus_pipeline.run(spark, folder).where("start = 0"), "doc_tokens"
    )
    labels = collect_by_id(read_table(spark, folder, "labels"), "toxic")
    clean_retained, toxic_retained = (
        [doc_id in packed_docs for doc_id in labels if labels[doc_id] == label]
        for label in (0, 1)
    )
    assert sum(clean_retained) > 0.9 * len(clean_retained) and sum(
        toxic_retained
    ) < 0.4 * len(toxic_retained)
