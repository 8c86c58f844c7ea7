"""Bin packing of document pieces into training sequences to minimise padding.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002): start a
sequence with the longest remaining piece, then add the subset of other pieces that leaves the
least slack. Pieces of equal length are interchangeable, so planning runs on a length histogram
whose size is bounded by the capacity regardless of corpus size. Spark then ranks the pieces within
each length, and a piece's rank determines its sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.tasks import stored
from offerlens.llm.tokens import ID_BYTES
from offerlens.session import get_shuffle_parallelism

CAPACITY = 1024

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "count",
    "first_offset",
)


def find_best_fill_pattern(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that best fill one sequence, including the longest piece.

    Solves subset sum with a bitset: bit n of `sums` is set if some subset of the pieces seen so far
    totals n tokens. Longer pieces are tried first and preferred when backtracking, which reserves
    short pieces for small gaps.
    """
    max_length = max(counts)
    remaining_capacity = capacity - max_length
    sums = 1
    history = []
    capacity_mask = (2 << remaining_capacity) - 1
    for length in sorted((n for n in counts if n <= remaining_capacity), reverse=True):
        history.append((length, sums))
        for _ in range(
            min(counts[length] - (length == max_length), remaining_capacity // length)
        ):
            sums = (sums | sums << length) & capacity_mask
        if sums >> remaining_capacity:
            break
    pattern = Counter({max_length: 1})
    target_sum = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def build_minimum_slack_plan(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, number of sequences) pairs that together pack all pieces.

    Each pattern is repeated while enough pieces remain, which at least halves the count of some
    length. There are therefore at most `capacity` * log2(pieces) patterns.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    remaining = +Counter(counts)
    while remaining:
        pattern = find_best_fill_pattern(remaining, capacity)
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        remaining -= Counter(
            {length: count * n_sequences for length, count in pattern.items()}
        )
        yield pattern, n_sequences


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece from `tokenize_documents` a `sequence_id` and an `offset` within it.

    Requires `doc_id`, `start` and `length`. Other columns are passed through, except that existing
    `sequence_id` and `offset` columns are overwritten. Sequences are numbered from 0 and filled
    contiguously from offset 0. The order of equal-length pieces depends on their ids and the
    shuffle parallelism, not on input partitioning. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    shard = F.pmod(
        F.xxhash64("doc_id", "start"), F.lit(4 * get_shuffle_parallelism(spark))
    ).alias("shard")
    unassigned = pieces.drop("sequence_id", "offset")
    sharded = stored(unassigned.select("length", shard, F.struct("*").alias("piece")))

    histogram = dict(sharded.groupBy("length").count().take(capacity + 1))
    slots = list(_iter_slots(build_minimum_slack_plan(histogram, capacity)))
    columns = [
        pa.array([slot[i] for slot in slots], pa.int64())
        for i in range(len(_SLOT_COLUMNS))
    ]
    plan = spark.createDataFrame(pa.table(columns, names=_SLOT_COLUMNS))

    rank, count = F.col("rank"), F.col("count")
    assigned = _rank_within_length(sharded).join(F.broadcast(plan), "length")
    assigned = assigned.where(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    return assigned.withColumn("rank", rank - F.col("first_rank")).select(
        "piece.*",
        F.expr("first_sequence + rank div count").alias("sequence_id"),
        (F.col("first_offset") + rank % count * F.col("length")).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `n_tokens`, `offsets` and `ids`.

    `ids` is padded to `capacity` unless the token count is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    n_tokens = F.col("n_tokens")
    n_pad_tokens = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_pad_tokens)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.concat(token_ids, padding).alias("ids"),
        )
    )


def _iter_slots(plan: Iterator[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a slot per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, sequence_id, count, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, sharded to avoid single-task bottlenecks."""
    shard_sizes = df.groupBy("length", "shard").agg(F.count("*").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy("length").orderBy("shard"))
    offsets = shard_sizes.select(
        "length", "shard", (running_total - F.col("size")).alias("before")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = F.col("before") + F.row_number().over(shard_window) - 1
    return df.join(offsets, ["length", "shard"]).withColumn("rank", rank)
