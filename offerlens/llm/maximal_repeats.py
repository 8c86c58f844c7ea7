"""Exact substring deduplication using an enhanced suffix array.

The suffix array is sparse and partitioned: it indexes only suffixes that start at an anchor (see
`passages`), with one block per anchor. A stack-based scan of a block's longest common prefix (LCP)
array traverses its LCP interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004). Each interval is a
group of right-maximal occurrences. Where their left extensions also diverge, the shared substring
is a maximal repeat, and the group lists all of its occurrences in the block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from offerlens.llm.corpus import get_document_texts
from offerlens.llm.passages import BLOCK_PASSAGES, BYTES, Passage, WindowSearch

MIN_BYTES = 400


def find_repeat_occurrences(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Return `repeat_id`, `length`, `doc_id` and `start` for each maximal repeat occurrence.

    `repeat_id` is a hash of the repeated bytes. Repeats are maximal within their block. Passages
    are shorter than twice `min_bytes`, so a longer repeat is reported as a chain of overlapping
    groups. If a block was split, an occurrence with no match in its partition is covered by
    shorter repeats.
    """
    window_search = WindowSearch(BYTES, min_bytes, block_passages)
    find_occurrences = partial(_iter_occurrences, min_bytes=min_bytes)
    schema = "repeat_id string, length long, doc_id long, start long"
    return window_search.search(
        get_document_texts(documents), find_occurrences, schema
    ).distinct()


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove all occurrences of every repeated substring of at least `min_bytes` UTF-8 bytes.

    Occurrences may overlap or be in the same document, but never span documents. No copy is
    retained, even for identical texts. Returns one row per document with `doc_id`, `n_bytes`,
    `n_removed`, the merged removed ranges as `spans`, and the remaining bytes as `kept`. `kept`
    is binary because a span boundary may split a multi-byte character.

    Nothing is removed from null or short texts. Rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the greatest text, and other columns are ignored. Empty input
    returns an empty result.
    """
    corpus = get_document_texts(documents)
    window_search = WindowSearch(BYTES, min_bytes, block_passages)
    find_spans = partial(_iter_covered_spans, min_bytes=min_bytes)
    spans = window_search.search(
        corpus, find_spans, "doc_id long, start long, length long"
    )
    return window_search.cut(corpus, spans).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "spans", "kept"
    )


def iter_lcp_intervals(
    lcp: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree in post-order, as (prefix length, start, end).

    `lcp[i]` is the length of the longest common prefix of sorted strings i and i + 1. Intervals
    with a prefix shorter than `min_length` are skipped.
    """
    stack: list[tuple[int, int]] = []
    for index, length in enumerate([*lcp, -1]):
        start = index
        while stack and stack[-1][0] > length:
            depth, start = stack.pop()
            yield depth, start, index + 1
        if length >= min_length and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def find_maximal_repeats(
    passages: list[Passage], min_bytes: int
) -> Iterator[tuple[int, int, list]]:
    """Yield a block's repeats as (bytes before anchor, bytes from anchor on, passage indices)."""
    suffixes = _PackedStrings([p.units[p.lead :] for p in passages])
    left_contexts = _PackedStrings([p.units[: p.lead][::-1] for p in passages])
    suffix_array, lcp = suffixes.sort(range(len(passages)))
    for right_length, start, end in iter_lcp_intervals(lcp, 1):
        branch_ids = accumulate(
            (length == right_length for length in lcp[start : end - 1]), initial=0
        )
        branch_by_passage = dict(zip(suffix_array[start:end], branch_ids))
        min_left_length = max(0, min_bytes - right_length)
        members, left_lcp = left_contexts.sort(
            [i for i in branch_by_passage if passages[i].lead >= min_left_length]
        )
        for left_length, low, high in iter_lcp_intervals(left_lcp, min_left_length):
            group = members[low:high]
            # A group within one branch is not right-maximal and was found in a deeper interval.
            if any(
                branch_by_passage[member] != branch_by_passage[group[0]]
                for member in group
            ):
                yield left_length, right_length, group


class _PackedStrings:
    """Byte strings packed as integers so a single XOR finds the first mismatch between two."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.width = max(map(len, strings))
        self.numbers = [
            int.from_bytes(s.ljust(self.width, b"\0"), "big") for s in strings
        ]

    def sort(self, indices: Sequence[int]) -> tuple[list[int], list[int]]:
        """Return `indices` sorted by their strings, along with the corresponding LCP array."""
        strings, packed = self.strings, self.numbers
        order = sorted(indices, key=strings.__getitem__)
        lcp = []
        for i, j in pairwise(order):
            n_tail_bytes = ((packed[i] ^ packed[j]).bit_length() + 7) // 8
            lcp.append(min(self.width - n_tail_bytes, len(strings[i]), len(strings[j])))
        return order, lcp


def _iter_occurrences(passages: list[Passage], min_bytes: int) -> Iterator[tuple]:
    for left_length, right_length, group in find_maximal_repeats(passages, min_bytes):
        _, _, anchor_offset, units = passages[group[0]]
        repeat_id = xxh3_128_hexdigest(
            units[anchor_offset - left_length : anchor_offset + right_length]
        )
        for passage in map(passages.__getitem__, group):
            yield repeat_id, left_length + right_length, passage.doc_id, passage.start + passage.lead - left_length


def _iter_covered_spans(passages: list[Passage], min_bytes: int) -> Iterator[tuple]:
    """Yield each passage's repeats merged into one span, since they all overlap at its anchor."""
    max_left = [0] * len(passages)
    max_right = [0] * len(passages)
    for left_length, right_length, group in find_maximal_repeats(passages, min_bytes):
        for member in group:
            if left_length > max_left[member]:
                max_left[member] = left_length
            if right_length > max_right[member]:
                max_right[member] = right_length
    for passage, left_length, right_length in zip(passages, max_left, max_right):
        if right_length:
            yield passage.doc_id, passage.start + passage.lead - left_length, left_length + right_length
