"""Tests for tokenization (against a reference tokenizer) and packing (round trip, brute force)."""

import struct
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from offerlens.llm import queries
from offerlens.llm.packing import (
    find_best_fill_pattern,
    build_minimum_slack_plan,
    pack_pieces,
    assemble_sequences,
)
from offerlens.llm.tokens import (
    Encoder,
    default_tokenizer_path,
    extract_merge_ranks,
    tokenize_documents,
)
from tests.llm.corpora import awkward, make_random_text
from tests.support import values

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "\x85",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "1",
    ".",
]


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encode():
    tokenizer_json = Path(default_tokenizer_path()).read_text(encoding="utf-8")
    assert len(merge_ranks := extract_merge_ranks(tokenizer_json)) == 50_256
    return Encoder(tokenizer_json, merge_ranks).encode


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text()
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encode, texts):
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode(texts) == list(map(as_bytes, expected_ids))


def test_sample_document_encoding_matches_reference_tokenizer(
    tokenizer, encode, data_root
):
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    assert encode(texts) == [
        as_bytes(encoding.ids) for encoding in tokenizer.encode_batch(texts)
    ]


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    lowercase_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    lowercase_tokenizer.normalizer = normalizers.Lowercase()
    assert extract_merge_ranks(lowercase_tokenizer.to_str()) is None
    (ids,) = Encoder(lowercase_tokenizer.to_str(), None).encode(["A B"])
    assert ids == as_bytes(lowercase_tokenizer.encode("a b").ids)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_fill_pattern_is_optimal_and_plan_uses_every_piece(lengths):
    *rest, longest = sorted(lengths)
    subset_sums = (
        longest + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(rest, n)
    )
    pattern = find_best_fill_pattern(Counter(lengths), 30)
    assert sum(pattern.elements()) == max(total for total in subset_sums if total <= 30)
    plan = build_minimum_slack_plan(Counter(lengths), 30)
    assert sorted(n for p, count in plan for n in [*p.elements()] * count) == sorted(
        lengths
    )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = {length: 10**12 // (length + 50) for length in range(1, 1025)}
    assert len(list(build_minimum_slack_plan(counts, 1024))) < 3000


def test_packing_round_trips_edge_case_documents(spark, tokenizer):
    docs_df, texts = awkward(
        spark, [make_random_text(n, n) for n in range(150)] + ["the same"] * 100
    )
    packed_df = pack_pieces(tokenize_documents(docs_df, 256), 256)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 256).collect()
    }
    reconstructed = dict.fromkeys(texts, b"")
    token_counts = Counter()
    for piece in packed_df.orderBy("doc_id", "start").collect():
        assert len(reconstructed[piece.doc_id]) == 4 * piece.start
        ids = sequences[piece.sequence_id].ids
        reconstructed[piece.doc_id] += ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        token_counts[piece.sequence_id] = max(
            token_counts[piece.sequence_id], piece.offset + piece.length
        )
    for doc_id, text in texts.items():
        assert reconstructed[doc_id] == as_bytes([*tokenizer.encode(text).ids, 0])
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        token_counts[sequence_id] == row.n_tokens <= 256
        for sequence_id, row in sequences.items()
    )


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, as_bytes([7] * n)) for n in (3, 4)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert values(assemble_sequences(packed_df, 8, pad_id=9), "sequence_id", "ids") == [
        (3, as_bytes([7, 7, 7, 9, 9, 9, 9, 9])),
        (4, as_bytes([7, 7, 7, 7])),
    ]


def test_handles_column_name_collisions_and_rejects_oversized_piece(spark):
    columns = ["doc_id", "start", "length", "rank", "shard", "offset"]
    pieces_df = spark.createDataFrame([(1, 0, 5, "a", "b", "c")], columns)
    assert values(pack_pieces(pieces_df, 8)) == [(1, 0, 5, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_pieces(pieces_df, 4)


def test_sample_documents_need_little_padding(spark, data_root):
    packed_df = queries.packed_pieces(spark, str(data_root / "sf0.01"))
    token_counts = [
        n_tokens
        for _, n_tokens in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(token_counts) <= 1024 and sum(token_counts) > 0.98 * 1024 * len(
        token_counts
    )
