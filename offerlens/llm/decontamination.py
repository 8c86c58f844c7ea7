"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

The automaton operates on words: each benchmark word is encoded as one code point, and all
out-of-vocabulary words share another. This makes it several times smaller than a character-level
automaton, and match offsets are word indices that map directly back to the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.corpus import WORD_NORMALIZATION_TABLE, get_document_texts, utf8
from offerlens.llm.passages import merge_spans
from offerlens.llm.tasks import map_rows, stored

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# An automaton uses about 100 times the memory of its input text.
MAX_AUTOMATON_TEXT_BYTES = 2 << 20

_UNKNOWN_WORD_SYMBOL = "\x01"
_SCAN_SCHEMA = "doc_id long, n_words long, item_ids array<string>, bounds array<long>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<start long, end long>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_automaton_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find the words in each document covered by a benchmark n-gram of `window_words` words.

    `text_cols` are the text columns of `benchmark`, such as question and answer. A text shorter
    than `window_words` must match in full. Words are sequences of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Returns one row per document with `doc_id`,
    `n_words`, `n_hit`, the matched `item_ids` as sorted strings, the matched `spans` as code point
    offsets in the original text, and `contaminated`, which is true if at least one word and at
    least `min_hit_percent` percent of the words match.

    The automaton is broadcast and the corpus is scanned once, without a shuffle. A benchmark
    larger than `max_automaton_text_bytes` is split into shards, with one scan per shard.

    Null text is treated as empty. Items with a null id are ignored, and items that share an id
    are treated as one item with all their texts. Documents with a null id are dropped, and the
    rest are deduplicated by id, keeping the greatest text. Other columns are ignored, and an
    empty corpus produces an empty result.
    """
    corpus = get_document_texts(documents)
    sc = documents.sparkSession.sparkContext
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(utf8, text_cols))).alias("text"),
    )

    def scan_corpus(shard: DataFrame) -> DataFrame:
        automaton = sc.broadcast(_build_automaton(shard.collect(), window_words))
        return map_rows(corpus, partial(_scan_document, automaton), _SCAN_SCHEMA)

    shards = _split_by_size(items.distinct(), max_automaton_text_bytes)
    scan_results = reduce(
        DataFrame.union, (stored(scan_corpus(shard)) for shard in shards)
    )
    if len(shards) > 1:
        merge_aggs = (
            F.flatten(F.collect_list(name)) for name in ("item_ids", "bounds")
        )
        scan_results = scan_results.groupBy("doc_id", "n_words").agg(*merge_aggs)
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return map_rows(scan_results, _summarise_hits, _RESULT_SCHEMA).withColumn(
        "contaminated", is_contaminated
    )


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition `items`, adding shards until each one's measured size fits `max_bytes`."""
    item_bytes, n_shards = F.octet_length("text") + F.octet_length("item_id"), 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            F.sum(item_bytes).alias("part"), F.max(item_bytes).alias("item")
        )
        largest_shard_bytes, largest_item_bytes = shard_sizes.agg(
            F.max("part"), F.max("item")
        ).first()
        if (largest_shard_bytes or 0) <= max_bytes:
            return [items.where(shard_id == index) for index in range(n_shards)]
        if largest_item_bytes > max_bytes:
            raise ValueError(
                f"An item has {largest_item_bytes} bytes; raise max_automaton_text_bytes"
            )
        n_shards = n_shards * largest_shard_bytes // max_bytes + 1


def _build_automaton(items: Iterable[tuple[str, bytes]], window_words: int) -> tuple:
    """Return the word-to-symbol vocabulary, automaton, and each n-gram's length and item ids."""
    vocabulary = {}
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = bytes(text).translate(WORD_NORMALIZATION_TABLE).split()
        encoded = "".join(
            vocabulary.setdefault(word, chr(len(vocabulary) + 2)) for word in words
        )
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_ngram[encoded[start : start + window_words]].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, ngram in enumerate(item_ids_by_ngram):
        automaton.add_word(ngram, ngram_id)
    automaton.make_automaton()
    return (
        vocabulary,
        automaton,
        [(len(ngram), tuple(ids)) for ngram, ids in item_ids_by_ngram.items()],
    )


def _scan_document(built: Broadcast, doc_id: int, text: bytes) -> Iterator[tuple]:
    """Scan a document for benchmark n-grams using the broadcast automaton.

    Each matched span adds four bounds: its start and end in words, then in code points of `text`.
    """
    vocabulary, automaton, ngram_info = built.value
    normalized = text.translate(WORD_NORMALIZATION_TABLE)
    words = normalized.split()
    encoded = "".join(map(vocabulary.get, words, repeat(_UNKNOWN_WORD_SYMBOL)))
    matches = list(automaton.iter(encoded)) if ngram_info else []
    item_ids = {
        item_id
        for ngram_id in {n for _, n in matches}
        for item_id in ngram_info[ngram_id][1]
    }
    spans = merge_spans(
        (last_index + 1 - ngram_info[ngram_id][0], last_index + 1)
        for last_index, ngram_id in matches
    )
    # Normalization maps characters one-to-one, so offsets also apply to the original text.
    offsets = spans and [
        word.span()
        for word in re.finditer("[^ ]+", normalized.decode(errors="replace"))
    ]
    bounds = [
        bound
        for start, end in spans
        for bound in (start, end, offsets[start][0], offsets[end - 1][1])
    ]
    yield doc_id, len(words), list(item_ids), bounds


def _summarise_hits(
    doc_id: int, n_words: int, item_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple]:
    spans = bounds.reshape(-1, 4).tolist()
    n_hit = sum(end - start for start, end in merge_spans(span[:2] for span in spans))
    yield doc_id, n_words, n_hit, sorted(set(item_ids)), merge_spans(
        span[2:] for span in spans
    )
