"""Bloom filter pre-filtering to reduce the number of shuffled rows.

A wide row takes many times its Parquet size in a shuffle or sort. When only some keys matter,
a Bloom filter of those keys is broadcast, and rows it rules out skip the shuffle. The remaining
rows are compared exactly, so a saturated filter costs time but never changes the result.

Inputs are scanned more than once, so they should be file-backed or cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.operators.newest import one_per_key
from offerlens.operators.skew import get_broadcast_capacity, fits_broadcast
from offerlens.session import materialise_to_parquet

# A key sets one bit in each word of its block. At this load the false positive rate is about 0.1%.
KEYS_PER_BLOCK = 32

_HASH, _BLOCK = "_key_hash", "_block"
_WORDS = [f"_word{i}" for i in range(8)]
_BLOCK_BYTES = 8 * (1 + len(_WORDS))


@dataclass(frozen=True)
class KeyBloomFilter:
    """A broadcast-sized Bloom filter of keys. May give false positives, never false negatives."""

    keys: StructType
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, at_least: int = 1) -> KeyBloomFilter:
        """Build a filter of keys occurring `at_least` times or more. Only hashes are shuffled."""
        counts = keys_df.groupBy(_hash_keys(keys_df.schema)).count()
        hashes = materialise_to_parquet(
            counts.where(F.col("count") >= at_least).select(_HASH)
        )
        target_blocks = hashes.count() // KEYS_PER_BLOCK
        n_blocks = max(
            1, min(target_blocks, get_broadcast_capacity(keys_df, _BLOCK_BYTES))
        )
        words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks().items())
        return cls(
            keys_df.schema,
            materialise_to_parquet(hashes.groupBy(_block(n_blocks)).agg(*words)),
            n_blocks,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        hashed = df.select("*", _hash_keys(self.keys)).select(
            "*", _block(self.n_blocks)
        )
        probed = hashed.join(F.broadcast(self.blocks), _BLOCK, "left")
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()
        )
        might_match = F.coalesce(reduce(and_, bit_checks), F.lit(False))
        candidates = probed.where(might_match)
        unmatched = probed.where(~might_match)
        return candidates.drop(_HASH, _BLOCK, *_WORDS), unmatched.drop(
            _HASH, _BLOCK, *_WORDS
        )


def bloom_deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `one_per_key`, but for a large table only possible duplicates are shuffled."""
    if fits_broadcast(df.select(*keys)):
        return one_per_key(df, keys)
    candidates, unique = KeyBloomFilter.of(df.select(*keys), at_least=2).split(df)
    return unique.unionByName(one_per_key(candidates, keys))


def bloom_anti_join(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join on the columns of `exclusions`, shuffling only the rows that may match."""
    if fits_broadcast(exclusions):
        return df.join(F.broadcast(exclusions), exclusions.columns, "left_anti").select(
            *df.columns
        )
    candidates, unmatched = KeyBloomFilter.of(exclusions).split(df)
    return unmatched.unionByName(
        candidates.join(exclusions, exclusions.columns, "left_anti")
    )


def _hash_keys(key_schema: StructType) -> Column:
    return F.xxhash64(
        *(F.col(key.name).cast(key.dataType) for key in key_schema)
    ).alias(_HASH)


def _block(n_blocks: int) -> Column:
    return F.pmod(_HASH, F.lit(n_blocks)).alias(_BLOCK)


def _bit_masks() -> dict[str, Column]:
    """Return a key's single-bit mask for each word, each chosen by six bits of a second hash."""
    rehash = F.xxhash64(_HASH)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(rehash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORDS))
    )
    return {
        word: F.call_function("shiftleft", one, offset)
        for word, offset in zip(_WORDS, offsets)
    }
