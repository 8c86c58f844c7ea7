"""64-bit word and n-gram hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `ngram_size` symbols, in about log2(`ngram_size`) passes."""
    hashes = symbols * GOLDEN_RATIO_64
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes >> np.uint64(29)) ^ prefix_hashes
        ) * GOLDEN_RATIO_64 + hashes[step:]
        current_size += step
    return hashes
