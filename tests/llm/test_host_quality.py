"""Test quality metrics against brute force, and host filtering against hand-computed results."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlens.llm.corpus import WORD_PATTERN
from offerlens.llm.host_quality import (
    fit_beta_prior,
    evaluate_document_quality,
    measure,
)
from tests.llm.corpora import awkward, collect_by_id, documents, make_random_text
from tests.support import get_physical_plan


def figures(text):
    words = tuple(word.decode() for word in text.encode().split())
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    def make_repetitive_text(n_filler_words):
        return f"{make_random_text(1, 15)} {make_random_text(2, n_filler_words)} {make_random_text(1, 15)}"

    sample_texts = [
        make_repetitive_text(70),
        make_repetitive_text(69),
        make_random_text(3, 20),
        make_random_text(3, 19),
        "a#\n \n \na#\na# \na#\n<|>",
    ]
    df, texts = awkward(spark, sample_texts)
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_by_id(evaluate_document_quality(df), *columns)
    assert actual == {doc_id: figures(text) for doc_id, text in texts.items()}
    assert [actual[doc_id][-1] for doc_id in range(4)] == [False, True, False, True]


def test_rejects_valid_documents_from_low_quality_host_unless_sample_is_too_small(
    spark, as_if_huge
):
    spam_text = make_random_text(0, 30).replace(" ", "### ")
    hosts = {f"good{n}.example": (40, n % 3) for n in range(30)}
    hosts |= {
        "https://WWW.Spam.example/a?b": (60, 50),
        "tiny.example": (3, 2),
        None: (9, 8),
    }
    rows = [
        (host, n < n_spam)
        for host, (total, n_spam) in hosts.items()
        for n in range(total)
    ]
    texts = [
        spam_text if is_spam else make_random_text(n, 30)
        for n, (_, is_spam) in enumerate(rows)
    ]
    result = evaluate_document_quality(
        documents(spark, enumerate(texts), source=[row[0] for row in rows])
    )
    rejected = (
        result.where("NOT kept").groupBy("host", "failed_rules").count().collect()
    )
    assert sorted(rejected) == [
        ("spam.example", [], 10),
        ("spam.example", ["symbols"], 50),
    ]
    assert 0.1 < result.where("host = 'tiny.example'").first().host_failure_rate < 0.5


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = random.Random(1)
    hosts = [(rng.randint(1, 40), rng.betavariate(3, 12)) for _ in range(5000)]
    rows = [(n, sum(rng.random() < rate for _ in range(n))) for n, rate in hosts]
    prior = fit_beta_prior(
        spark.createDataFrame(rows, "n_documents long, n_failed long")
    )
    assert prior == pytest.approx((3, 12), rel=0.2)


def test_metrics_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, data_root):
    df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_physical_plan(measure(df.withColumn("host", F.col("source")), 8))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1 and plan.count("concat_ws") == 1
