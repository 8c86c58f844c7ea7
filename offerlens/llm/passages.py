"""Co-locate all occurrences of each repeated window without shuffling every window.

A window is a fixed number of consecutive units (words or bytes). Its *anchor* is the n-gram
inside it with the minimum hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical
windows have the same anchor at the same offset. Consecutive windows usually share an anchor, and
together form a *passage*. A passage can only repeat if its anchor does, so anchors are counted
first, and only passages with a repeated anchor are shuffled, into one *block* per anchor.

Oversized blocks are salted into parts that are searched independently. Duplicates across parts
are found in another pass, over each part's deduplicated pieces keyed by a longer anchor.
Eventually the anchor is the whole window and each part emits one row, so every block fits in a
task. Hashes are used only for grouping; searches compare text, and no repeated window is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from offerlens.llm.hashing import hash_ngrams, word_hashes
from offerlens.llm.tasks import (
    join_groups,
    map_groups,
    map_rows,
    stored,
    split_large_groups,
)

BLOCK_PASSAGES = 512
# Each pass divides the maximum number of windows per piece by this factor.
_REFINEMENT_FACTOR = 8
_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_PASSAGE_SCHEMA = "anchor long, doc_id long, start long, lead int, content binary"


class Alphabet(NamedTuple):
    """A unit type's separator and its functions to split, join and encode units as integers."""

    separator: bytes
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    symbols: Callable[[Sequence], np.ndarray]


WORDS = Alphabet(b" ", lambda text: tuple(text.split()), b" ".join, word_hashes)
BYTES = Alphabet(
    b"", bytes, bytes, lambda text: np.frombuffer(text, np.uint8).astype(np.uint64)
)


class Passage(NamedTuple):
    """A slice of a document's `units` at offset `start`, with its anchor `lead` units in."""

    doc_id: int
    start: int
    lead: int
    units: Sequence


@dataclass(frozen=True)
class WindowSearch:
    """Searches all windows of `size` units, in blocks of up to about `block_passages` passages."""

    alphabet: Alphabet
    size: int
    block_passages: int = BLOCK_PASSAGES

    def __post_init__(self) -> None:
        if self.size < 1 or self.block_passages < 2:
            raise ValueError(
                "A window needs at least one unit, and a block two passages"
            )

    @property
    def anchor_size(self) -> int:
        """Anchor length: long enough to rarely match by chance, short enough for windows to share."""
        return max(1, self.size // 3)

    def search(
        self,
        texts: DataFrame,
        find_matches: Callable[[list[Passage]], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Apply `find_matches` to each block's passages, in corpus order, and return its rows.

        Every occurrence of a repeated window shares some block with another occurrence, and all
        but the first share a block with an earlier one.
        """
        passages = self._shared_passages(texts)
        results = []
        n_windows = self.size - self.anchor_size + 1
        while True:
            n_windows = max(1, n_windows // _REFINEMENT_FACTOR)
            output = map_groups(
                split_large_groups(passages, self.block_passages, "doc_id", "start"),
                ["anchor", "part", "n_parts"],
                ["doc_id", "start", "lead", "content"],
                partial(self._search_block, find_matches, n_windows),
                f"found struct<{schema}>, piece struct<{_PASSAGE_SCHEMA}>",
            ).transform(stored)
            results.append(output.where(F.col("found").isNotNull()).select("found.*"))
            pieces = output.where(F.col("piece.anchor").isNotNull()).select("piece.*")
            if pieces.isEmpty():
                return reduce(DataFrame.union, results)
            passages = _filter_repeated_anchors(pieces)

    def cut(self, texts: DataFrame, spans: DataFrame) -> DataFrame:
        """Remove `spans` (`doc_id`, `start`, `length`), which may overlap, from all `texts`.

        Returns `doc_id`, `n_units`, `n_removed`, the merged removed ranges as `spans` (`start`,
        `end`), and the remaining units as `kept`.
        """
        span_bounds = F.array("start", F.col("start") + F.col("length"))
        bounds_by_doc = spans.groupBy("doc_id").agg(
            F.flatten(F.collect_list(span_bounds))
        )
        return map_rows(
            texts.join(bounds_by_doc, "doc_id", "left"),
            self._cut_document,
            "doc_id long, n_units long, n_removed long,"
            " spans array<struct<start long, end long>>, kept binary",
        )

    def _shared_passages(self, texts: DataFrame) -> DataFrame:
        anchors = map_rows(texts, self._anchors, "doc_id long, anchors array<long>")
        anchors = stored(
            anchors.select("doc_id", F.posexplode("anchors").alias("place", "anchor"))
        )
        index_count_pairs = F.flatten(F.collect_list(F.array("place", "n_rows")))
        candidates = stored(
            _filter_repeated_anchors(anchors)
            .groupBy("doc_id")
            .agg(index_count_pairs.alias("wanted"))
        )
        return map_rows(
            texts.join(candidates, "doc_id"),
            self._fetch,
            f"{_PASSAGE_SCHEMA}, n_rows long",
        )

    def _layout(self, units: Sequence) -> np.ndarray:
        """Return one (anchor hash, start, lead, end) row per passage of a document."""
        layouts = [np.empty((0, 4), np.int64)]
        for offset in range(0, len(units) - self.size + 1, _WINDOW_BATCH_SIZE):
            chunk = units[offset : offset + _WINDOW_BATCH_SIZE + self.size - 1]
            hashes = hash_ngrams(self.alphabet.symbols(chunk), self.anchor_size)
            min_positions = _sliding_window_argmin(
                hashes, self.size - self.anchor_size + 1
            )
            boundaries = np.concatenate(
                ([0], np.flatnonzero(np.diff(min_positions)) + 1, [len(min_positions)])
            )
            starts = boundaries[:-1]
            ends = boundaries[1:] + self.size - 1
            anchor_pos = min_positions[starts]
            columns = (
                hashes[anchor_pos].view(np.int64),
                offset + starts,
                anchor_pos - starts,
                offset + ends,
            )
            layouts.append(np.array(columns).T)
        return np.concatenate(layouts)

    def _anchors(self, doc_id: int, text: bytes) -> Iterator[tuple]:
        yield doc_id, self._layout(self.alphabet.split(text))[:, 0]

    def _fetch(
        self, doc_id: int, text: bytes, index_count_pairs: np.ndarray
    ) -> Iterator[tuple]:
        units = self.alphabet.split(text)
        layout = self._layout(units)[index_count_pairs[::2]]
        counts = index_count_pairs[1::2]
        for (anchor, start, lead, end), n_rows in zip(layout.tolist(), counts.tolist()):
            yield anchor, doc_id, start, lead, self.alphabet.join(
                units[start:end]
            ), n_rows

    def _search_block(
        self,
        find_matches: Callable,
        n_windows: int,
        anchor: int,
        part: int,
        n_parts: int,
        rows: list,
    ) -> Iterator[tuple]:
        split = self.alphabet.split
        passages = [Passage(*row[:3], split(row[3])) for row in sorted(rows)]
        for match in find_matches(passages):
            yield match, None
        if n_parts > 1:
            for piece in self._distinct_pieces(passages, n_windows):
                yield None, piece

    def _distinct_pieces(
        self, passages: list[Passage], n_windows: int
    ) -> Iterator[tuple]:
        """Split passages into pieces of up to `n_windows` windows; deduplicate, keeping the first.

        Split points are relative to the anchor, so identical windows fall between the same two.
        A piece's new anchor is the units common to all windows between its split points.
        """
        seen, join = set(), self.alphabet.join
        for doc_id, start, lead, units in passages:
            for last in range(lead, -1, -n_windows):
                first = max(0, last - n_windows + 1)
                piece = units[first : last + self.size]
                if len(piece) >= self.size and (lead - first, piece) not in seen:
                    seen.add((lead - first, piece))
                    anchor_text = join(units[last : last + self.size - n_windows + 1])
                    anchor = xxh3_64_intdigest(anchor_text) - (1 << 63)
                    yield anchor, doc_id, start + first, last - first, join(piece)

    def _cut_document(
        self, doc_id: int, text: bytes, bounds: np.ndarray | None
    ) -> Iterator[tuple]:
        units = self.alphabet.split(text)
        spans = [] if bounds is None else merge_spans(bounds.reshape(-1, 2).tolist())
        gaps = zip(
            [0, *(end for _, end in spans)],
            [*(start for start, _ in spans), len(units)],
        )
        retained = [
            self.alphabet.join(units[start:end]) for start, end in gaps if start < end
        ]
        n_removed = sum(end - start for start, end in spans)
        yield doc_id, len(units), n_removed, spans, self.alphabet.separator.join(
            retained
        )


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, end) spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _filter_repeated_anchors(df: DataFrame) -> DataFrame:
    """Keep rows whose anchor occurs more than once, adding its count as `n_rows`."""
    counts = df.groupBy("anchor").agg(F.count("*").alias("n_rows"))
    return join_groups(df, stored(counts.where(F.col("n_rows") > 1)), "anchor")


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)
