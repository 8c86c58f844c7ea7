"""Test contamination detection against a brute-force n-gram search, using synthetic questions."""

import re

import pytest

from offerlens.llm.decontamination import find_contamination
from tests.llm.corpora import awkward, collect_by_id, documents, make_random_text

SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item) if item_id is not None else ()
        ngram_size = min(len(item), 13)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_bytes", [10_000, 450])
def test_edge_cases_match_brute_force_with_one_or_multiple_automata(spark, max_bytes):
    items = [
        (9, make_random_text(1, 30)),
        (10, make_random_text(1, 14)),
        (10, "Two words"),
        (3, "one"),
        (3, "one"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, make_random_text(2, 20)),
        (6, make_random_text(3, 40)),
        (7, "la la"),
    ]
    sample_texts = [
        make_random_text(1, 30).upper().replace(" ", ",\n "),
        make_random_text(1, 12),
        f"{make_random_text(1, 13)} {make_random_text(5, 247)}",
        f"{make_random_text(1, 13)} {make_random_text(5, 248)}",
        f"two-words; twowords, someone {make_random_text(2, 20)} {make_random_text(3, 20)}",
    ]
    df, texts = awkward(spark, sample_texts)
    benchmark = spark.createDataFrame(items, SCHEMA)
    result = find_contamination(df, benchmark, max_automaton_text_bytes=max_bytes)
    actual = collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == {
        doc_id: brute_force_contamination(text, items) for doc_id, text in texts.items()
    }
    assert actual[0] == (30, 30, ["10", "9"], True)
    assert [actual[doc_id][3] for doc_id in (1, 2, 3)] == [False, True, False]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "😀 Née:  WHAT is\n it...? Well -- a «pear» tree!"
    benchmark = spark.createDataFrame(
        [("q", "What is it?", "A «pear»")], ["item_id", "ask", "say"]
    )
    row = find_contamination(
        documents(spark, [(1, text)]), benchmark, ["ask", "say"]
    ).first()
    assert [text[start:end] for start, end in row.spans] == ["WHAT is\n it", "a «pear»"]


def test_empty_benchmark_has_no_matches_and_oversized_item_raises(spark):
    df = documents(spark, [(1, "some words")])
    assert find_contamination(df, spark.createDataFrame([], SCHEMA)).first()[1:3] == (
        2,
        0,
    )
    with pytest.raises(ValueError, match="raise max_automaton_text_bytes"):
        benchmark = spark.createDataFrame([(1, make_random_text(1, 50))], SCHEMA)
        find_contamination(df, benchmark, max_automaton_text_bytes=100)
