"""Tests for word- and byte-level substring deduplication against brute-force sliding windows."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.maximal_repeats import (
    find_maximal_repeats,
    iter_lcp_intervals,
    remove_repeats,
    find_repeat_occurrences,
)
from offerlens.llm.passages import Passage
from offerlens.llm.substring_dedup import (
    find_duplicate_factors,
    parse_block,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    awkward,
    collect_by_id,
    documents,
    replace_random_words,
    make_random_text,
)


def windows(sequence, window_size):
    return [
        (start, sequence[start : start + window_size])
        for start in range(len(sequence) - window_size + 1)
    ]


def brute_force_word_dedup(texts, window_size):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = tuple(texts[doc_id].encode().split()), set()
        for start, window in windows(words, window_size):
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        kept_bytes = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id] = (len(words), len(removed_positions), kept_bytes.decode())
    return result


def brute_force_byte_dedup(texts, window_size):
    counts = Counter(
        hash(w)
        for text in texts.values()
        for _, w in windows(text.encode(), window_size)
    )
    result = {}
    for doc_id, text in texts.items():
        data = text.encode()
        starts = [
            start
            for start, window in windows(data, window_size)
            if counts[hash(window)] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window_size)
        }
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        n_spans = sum(pos - 1 not in removed_positions for pos in removed_positions)
        result[doc_id] = (len(data), len(removed_positions), n_spans, kept_bytes)
    return result


def run_word_dedup(docs_df, **options):
    return collect_by_id(
        remove_duplicate_substrings(docs_df, **options), "n_words", "n_removed", "text"
    )


def run_byte_dedup(docs_df, **options):
    result_df = remove_repeats(docs_df, **options).selectExpr(
        "*", "size(spans) AS n_spans"
    )
    return collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept")


@pytest.fixture
def overlapping(spark):
    base_text = make_random_text(1, 400)
    passage = make_random_text(2, 90)
    near_duplicates = [
        replace_random_words(base_text, seed, seed % 5) for seed in range(12)
    ]
    shared_passage_texts = [
        f"{make_random_text(seed, 30)}\n{passage} é{make_random_text(-seed, 30)}"
        for seed in range(10, 20)
    ]
    boundary_length_texts = [make_random_text(3, n) for n in (19, 20, 21)] + [
        make_random_text(4, 99)[:n] for n in (399, 400, 401)
    ]
    return awkward(
        spark,
        [
            *near_duplicates,
            *shared_passage_texts,
            *boundary_length_texts,
            f"{make_random_text(5, 80)} and {make_random_text(5, 80)}",
        ],
    )


def test_word_dedup_matches_brute_force_on_edge_cases(overlapping):
    docs_df, texts = overlapping
    assert run_word_dedup(docs_df) == brute_force_word_dedup(texts, 20)


def test_byte_dedup_matches_brute_force_on_edge_cases(overlapping):
    docs_df, texts = overlapping
    assert run_byte_dedup(docs_df) == brute_force_byte_dedup(texts, 400)


def make_two_symbol_texts(separator):
    """Build two-symbol texts: every anchor is a hot key, but most windows occur once or twice."""
    rng = random.Random(7)
    texts = [separator.join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)]
    return dict(enumerate(texts + texts[:1] * 30))


def test_word_dedup_finds_duplicates_across_block_splits(spark, as_if_huge):
    texts = make_two_symbol_texts(" ")
    actual = run_word_dedup(
        documents(spark, texts.items()), min_words=17, block_passages=8
    )
    assert actual == brute_force_word_dedup(texts, 17)


def test_byte_dedup_finds_duplicates_across_block_splits(spark):
    texts = make_two_symbol_texts("-")
    actual = run_byte_dedup(
        documents(spark, texts.items()), min_bytes=35, block_passages=8
    )
    assert actual == brute_force_byte_dedup(texts, 35)


def test_every_factor_references_earlier_matching_source(spark):
    words_by_id = {
        doc_id: replace_random_words(make_random_text(1, 300), doc_id, 3).split()
        for doc_id in range(6)
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    )
    factors = find_duplicate_factors(docs_df).collect()
    assert factors
    for doc_id, start, length, source_id, source_start in factors:
        assert length >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words_by_id[doc_id][start : start + length]
            == words_by_id[source_id][source_start : source_start + length]
        )


def test_finds_duplicate_spanning_factor_boundary():
    passages = [
        Passage(n, 0, 0, tuple(s)) for n, s in enumerate(["abcd", "cde", "abcdex"])
    ]
    assert list(parse_block(passages, 3)) == [(2, 0, 4, 0, 0), (2, 2, 3, 1, 0)]


def test_repeat_group_lists_every_occurrence(spark):
    texts = ["1abcdefgh2", "33abcdefgh4", "abcdefgh", "5abcdefgh6abcdefgh7", "abcdefg"]
    rows = find_repeat_occurrences(
        documents(spark, enumerate(texts)), min_bytes=8
    ).collect()
    assert len({(row.repeat_id, row.length) for row in rows}) == 1
    assert sorted(row[2:] for row in rows) == [(0, 1), (1, 2), (2, 0), (3, 1), (3, 10)]


def test_lcp_intervals_are_yielded_in_post_order():
    # The input is the longest common prefix (LCP) array of "banana".
    assert list(iter_lcp_intervals([1, 3, 0, 0, 2], 1)) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text("a\0", max_size=4)] * 2), min_size=1, max_size=7))
def test_block_repeats_are_left_and_right_maximal(contexts):
    passages = [
        Passage(0, 0, len(left), f"{left}#{right}".encode()) for left, right in contexts
    ]
    passages_by_substring = defaultdict(set)
    for passage_index, (left, right) in enumerate(contexts):
        for left_length in range(len(left) + 1):
            for right_length in range(len(right) + 1):
                passages_by_substring[
                    left[len(left) - left_length :], "#" + right[:right_length]
                ].add(passage_index)
    longest_by_group = {}
    for (left, right), group in passages_by_substring.items():
        if len(group) > 1 and len(left + right) >= 3:
            key = tuple(sorted(group))
            longest_by_group[key] = max(
                longest_by_group.get(key, ()), (len(left), len(right))
            )
    actual = [
        (tuple(sorted(group)), (a, b))
        for a, b, group in find_maximal_repeats(passages, 3)
    ]
    assert sorted(actual) == sorted(longest_by_group.items())
