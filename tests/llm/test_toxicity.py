"""Tests for the compression-based classifier on held-out documents. The insults are made up."""

import random

import pytest
from pyspark.sql import functions as F

from offerlens.llm import queries
from offerlens.llm.corpus import read_table
from offerlens.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel, is_held_out
from tests.llm.corpora import awkward, collect_by_id, documents, make_random_text

LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_word(seed, word):
    return " ".join(
        f"{make_random_text(repr((seed, n)), 30, 200)} {word}" for n in range(4)
    )


@pytest.fixture(scope="module")
def model(spark):
    words = ["Grobnitz!", "snarfles", *["grobnik", "unsnarfles", "harmless"] * 2]
    texts = [make_text_with_word(n, words[n % 8]) for n in range(400)]
    labels = [(n, int(n % 8 < 2)) for n in range(400)] + [
        (0, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(spark, enumerate(texts))
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_training_rows=300
    )


def test_rejects_insults_but_not_similar_words_or_edge_cases(spark, model):
    words = ["GROBNITZ", "snarfles,", "grobnik", "unsnarfles", "harmless"]
    docs_df, texts = awkward(
        spark, [make_text_with_word("new", word) for word in words]
    )
    scores = collect_by_id(model.score(docs_df), "score")
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert {
        doc_id for doc_id, score in scores.items() if score >= REJECTION_THRESHOLD
    } == {0, 1}


def test_detects_insult_at_any_offset(spark, model):
    texts = [
        f"{'x' * offset} grobnitz {make_random_text(offset, offset % 20, 200)}"
        for offset in range(120)
    ]
    docs_df = documents(
        spark, enumerate([*texts, f"{make_random_text(1, 50_000, 200)} grobnitz"])
    )
    assert min(collect_by_id(model.score(docs_df), "n_flagged").values()) >= 1


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None)]])
def test_rejects_nothing_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [(1, make_random_text(1, 50)), (2, None)])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert (
        max(collect_by_id(model.score(docs_df), "score").values()) < REJECTION_THRESHOLD
    )


def test_held_out_recall_and_precision(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, folder).where("held_out")
    labelled_scores_df = scores_df.join(read_table(spark, folder, "labels"), "doc_id")
    confusion_matrix = {
        row[:2]: row[2]
        for row in labelled_scores_df.groupBy("toxic", "predicted").count().collect()
    }
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0))
        > 0.9
    )
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0))
        > 0.9
    )


def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, data_root, tmp_path
):
    folder = str(data_root / "sf0.01")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, folder, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = (
        read_table(spark, folder, "documents").select("doc_id", "text").repartition(3)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    scores = [
        collect_by_id(queries.toxicity_scores(spark, path), "score")
        for path in (folder, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_does_not_overfit_to_rare_words_shared_by_few_toxic_documents(spark):
    texts = [
        make_text_with_word(n, "harmless" if n % 10 else "grobnitz") for n in range(900)
    ]
    rng = random.Random(0)
    for doc_id in range(900):
        words = (
            "".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=6)) for _ in range(30)
        )
        texts[doc_id] += f" {' '.join(words)}"
    for doc_id in range(10, 70, 10):
        texts[doc_id] += texts[0][-390:]
    docs_df = documents(spark, enumerate(texts))
    labels_df = spark.createDataFrame(
        [(n, int(n % 10 == 0)) for n in range(900)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(docs_df, labels_df)
    assert model.toxic.split() == [b"grobnitz"]
    scores = collect_by_id(model.score(docs_df), "score")
    assert {n for n, score in scores.items() if score >= REJECTION_THRESHOLD} == set(
        range(0, 900, 10)
    )
