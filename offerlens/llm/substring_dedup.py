"""Deduplicate word-level substrings using relative Lempel-Ziv parsing.

Relative Lempel-Ziv (Kuruppu, Puglisi and Zobel, 2010) encodes a text as factors, each a copy from
an indexed reference block. Here the blocks contain all earlier text in the corpus. Each passage of
a document is parsed against every block that could contain one of its windows, as identified by
the anchors in `passages`; any other block could only produce factors below the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.corpus import get_document_texts
from offerlens.llm.passages import BLOCK_PASSAGES, WORDS, Passage, WindowSearch

MIN_WORDS = 20

_FACTOR_SCHEMA = (
    "doc_id long, start long, length long, source_doc_id long, source_start long"
)


def find_duplicate_factors(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Find the factors of at least `min_words` words that together cover all repeated text.

    Returns `doc_id`, `start`, `length`, and the location of an earlier occurrence as
    `source_doc_id` and `source_start`. Offsets and lengths are in words. A long duplicate is
    returned as a chain of overlapping factors.
    """
    return _compute_factors(
        get_document_texts(documents), WindowSearch(WORDS, min_words, block_passages)
    )


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove every span of `min_words` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same text, so
    among identical texts the smallest id is kept. Words are split on ASCII whitespace and compared
    exactly. Returns one row per document with `doc_id`, `n_words`, `n_removed`, the removed
    `spans` as word offsets, and the remaining words joined by spaces as `text`.

    Nothing is removed from null or short texts. Rows with a null id are dropped, duplicate ids
    keep their maximum text, other columns are ignored, and empty input produces empty output.
    """
    corpus = get_document_texts(documents)
    window_search = WindowSearch(WORDS, min_words, block_passages)
    return window_search.cut(corpus, _compute_factors(corpus, window_search)).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


def parse_block(passages: list[Passage], min_words: int) -> Iterator[tuple]:
    """Greedily factorize each passage against earlier ones, adding new windows to the index.

    A greedy factor ends at the first mismatch with its source, but a match from another source may
    span that boundary. Parsing therefore resumes at the first window that crosses it.
    """
    index: dict[tuple, tuple[Passage, int]] = {}
    for passage in passages:
        words, pos = passage.units, 0
        while pos + min_words <= len(words):
            source, source_pos = index.setdefault(
                words[pos : pos + min_words], (passage, pos)
            )
            length = min_words
            if source is not passage or source_pos != pos:
                for word, source_word in zip(
                    words[pos + length :], source.units[source_pos + length :]
                ):
                    if word != source_word:
                        break
                    length += 1
                start = passage.start + pos
                yield passage.doc_id, start, length, source.doc_id, source.start + source_pos
            pos += length - min_words + 1


def _compute_factors(corpus: DataFrame, window_search: WindowSearch) -> DataFrame:
    return window_search.search(
        corpus, partial(parse_block, min_words=window_search.size), _FACTOR_SCHEMA
    )
