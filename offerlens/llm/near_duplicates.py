"""Near-duplicate document clustering using a Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
document has a MinHash signature. A tree node selects a signature position by hashing its path and
splits its documents by the MinHash value at that position, so similar documents tend to collide.
Small nodes are compared exhaustively, and large ones are split recursively. The number of
independent trees is chosen to reach the target recall for pairs at the similarity threshold.

Candidate generation uses only signatures and emits star-shaped edge sets rather than all pairs.
The edges form *candidate components*, within which matches are verified on the full shingle sets.
This avoids shuffling each text once per tree and skips verification for texts with no candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from offerlens.llm.corpus import get_document_texts
from offerlens.llm.hashing import hash_ngrams, word_hashes
from offerlens.llm.tasks import (
    find_heavy_groups,
    join_groups,
    map_groups,
    map_rows,
    stored,
)
from offerlens.operators.components import connected_components
from offerlens.operators.skew import fits_broadcast, salted_join

SIGNATURE_SIZE = 128

_TOKEN_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1024
# Bounds the documents per block: even the shortest counts as 1/N of a block's capacity.
_MAX_BLOCK_DOCUMENTS = 1024
# Up to this many blocks, comparing all block pairs is cheaper than pruning them first.
_BLOCK_COUNT_THRESHOLD = 8
_CORE, _STRAY, _LONER = range(3)


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `threshold_percent`. A pair at the threshold collides with probability `recall`
    even at unbounded tree depth, and more similar pairs with higher probability. Nodes of up to
    `leaf_size` documents are leaves, and tasks compare blocks of about `block_shingles` shingles.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    recall: float = 0.999
    leaf_size: int = 512
    block_shingles: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be 1 to 100 percent, and the recall below 1"
            )

    @property
    def levels(self) -> int:
        """Tree levels per shuffle, targeting a collision probability of 1/3 at the threshold."""
        return max(1, round(math.log(1 / 3, min(self.threshold_percent / 100, 0.95))))

    @property
    def survival(self) -> float:
        """Probability that a pair at the threshold still collides after `levels` levels."""
        return (self.threshold_percent / 100) ** self.levels

    @property
    def n_branches(self) -> int:
        """Branching factor for large nodes, set so a pair's expected shared path count grows."""
        return math.ceil(1.3 / self.survival)

    @property
    def n_trees(self) -> int:
        """Number of trees needed for `recall`, given a pair's per-tree extinction probability."""
        extinction = 0.0
        for _ in range(200):
            extinction = 1 - self.survival + self.survival * extinction**self.n_branches
        return math.ceil(math.log(1 - self.recall, extinction)) if extinction else 1

    @property
    def min_agreement(self) -> int:
        """MinHash matches required for a candidate: 4.5 standard deviations below the threshold."""
        threshold = self.threshold_percent / 100
        expected = SIGNATURE_SIZE * threshold
        return math.floor(expected - 4.5 * math.sqrt(expected * (1 - threshold)))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        words = text.lower().split()
        hashes = np.sort(
            hash_ngrams(word_hashes(words), min(self.shingle_words, len(words)))
        )
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def find_near_duplicate_groups(
    documents: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the lowest id in a document's connected component, and only the document
    with that id is kept. Texts are split on ASCII whitespace with A-Z lowercased; a text shorter
    than the shingle size produces a single shingle. The similarity threshold is inclusive.

    Null or blank text has no shingles and never matches. Rows with a null id are dropped,
    duplicate ids are deduplicated by keeping the greatest text, and other columns are ignored.
    Empty input returns an empty result.
    """
    corpus = get_document_texts(documents)
    sketches = _compute_sketches(corpus, paths)
    # Deduplicate identical shingle sets so that only one representative enters the trees.
    fingerprint_groups = stored(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"),
        )
    )
    distinct_sets = fingerprint_groups.select("first.*")
    edges = _build_candidate_edges(distinct_sets.drop("n_shingles"), paths)
    members, hubs = _build_candidate_components(
        edges, distinct_sets.drop("signature"), paths
    )
    # Broadcast the candidates when they fit, to look up their texts without shuffling the corpus.
    members = F.broadcast(members) if fits_broadcast(members) else members
    components = _verify_components(stored(members.join(corpus, "doc_id")), hubs, paths)

    representatives = fingerprint_groups.select(
        "fingerprint", F.col("first.doc_id").alias("node")
    )
    representatives = representatives.join(components, "node", "left")
    hot_keys = find_heavy_groups(fingerprint_groups, "fingerprint")
    labelled = salted_join(
        sketches.drop("signature"), representatives, ["fingerprint"], hot_keys, "left"
    )
    component_id = F.coalesce("component", "node", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(corpus: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    rng = np.random.default_rng(paths.seed)
    multipliers = rng.integers(1 << 32, size=SIGNATURE_SIZE, dtype=np.uint32) | 1

    def compute_sketch(doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = paths.shingles(text)
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        minhashes = np.full(SIGNATURE_SIZE, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            permuted = keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        # Give empty sets unique fingerprints so they never match and do not skew the label join.
        fingerprint = xxh3_128_digest(shingles) if len(keys) else b"empty %d" % doc_id
        yield doc_id, len(shingles), fingerprint, minhashes.astype(
            _TOKEN_DTYPE
        ).tobytes()

    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    return stored(map_rows(corpus, compute_sketch, schema))


def _build_candidate_edges(signatures: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return candidate edges (`doc_id`, `peer`), with a row for each node that found the pair."""
    roots = _branch(signatures, F.lit(paths.seed), paths.n_trees, paths.levels)
    # Most nodes hold a single document, so omit the signatures from the first shuffle.
    frontier = stored(roots.drop("signature"))
    edges = []
    while True:
        visited = stored(_visit_nodes(frontier, signatures, paths))
        edges.append(visited.where(F.col("peer").isNotNull()).select("doc_id", "peer"))
        pending = visited.where(F.col("node").isNotNull())
        if pending.isEmpty():
            return reduce(DataFrame.union, edges)
        frontier = _branch(pending, F.col("node"), paths.n_branches, paths.levels)


def _branch(rows: DataFrame, parent: Column, n_branches: int, levels: int) -> DataFrame:
    """Assign each `doc_id` to a `node` that is `levels` deep in each of the parent's branches."""

    def descend(path: Column, _: Column) -> Column:
        position = (
            F.pmod(path, F.lit(SIGNATURE_SIZE)).cast("int") * _TOKEN_DTYPE.itemsize + 1
        )
        return F.xxhash64(
            path, F.substring("signature", position, _TOKEN_DTYPE.itemsize)
        )

    branches = rows.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(n_branches)))
    )
    node = F.aggregate(
        F.sequence(F.lit(1), F.lit(levels)), F.xxhash64(parent, "branch"), descend
    )
    return branches.select(node.alias("node"), "doc_id", "signature")


def _visit_nodes(
    frontier: DataFrame, signatures: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Find a candidate `peer` per node and `doc_id`, setting `node` on rows to split further."""
    pivot = F.min_by("doc_id", F.xxhash64("node", "doc_id")).alias("pivot")
    nodes = frontier.groupBy("node").agg(F.count("*").alias("n_rows"), pivot)
    members = join_groups(frontier, stored(nodes.where(F.col("n_rows") > 1)), "node")
    if "signature" not in members.columns:
        members = members.join(signatures, "doc_id")
    members = members.withColumn("n_parts", F.ceil(F.col("n_rows") / paths.leaf_size))
    return map_groups(
        members.withColumn("part", _assign_partitions("n_parts", to_all="pivot")),
        ["node", "part", "n_parts", "pivot"],
        ["doc_id", "signature"],
        partial(_visit_node, paths),
        "doc_id long, peer long, node long, signature binary",
    )


def _assign_partitions(n_parts: str, to_all: str) -> Column:
    """Hash-partition by `doc_id`, replicating the document in column `to_all` to all partitions."""
    replicated = F.when(
        F.col("doc_id") == F.col(to_all), F.sequence(F.lit(0), F.col(n_parts) - 1)
    )
    return F.explode(
        replicated.otherwise(F.array(F.pmod(F.xxhash64("doc_id"), n_parts)))
    )


def _visit_node(
    paths: ChosenPathConfig,
    node: int,
    part: int,
    n_parts: int,
    pivot: int,
    members: list,
) -> Iterator[tuple]:
    """Compare a leaf exhaustively, or compare one partition of a large node against its pivot.

    Splitting would never separate a cluster of near duplicates, so those of the pivot stop here.
    No pairs are lost: by the triangle inequality, any candidate of theirs is close enough to the
    pivot to be added to its candidate component.
    """
    ids, signatures = zip(*members)
    minhashes = np.frombuffer(b"".join(signatures), _TOKEN_DTYPE).reshape(len(ids), -1)
    min_agreement = paths.min_agreement
    if n_parts == 1:
        groups = _iter_connected_groups(
            len(ids),
            lambda i, others: (minhashes[others] == minhashes[i]).sum(1)
            >= min_agreement,
        )
        yield from (
            (ids[i], ids[group[0]], None, None) for group in groups for i in group
        )
        return
    threshold = SIGNATURE_SIZE * paths.threshold_percent // 100
    agreements = (minhashes == minhashes[ids.index(pivot)]).sum(1).tolist()
    for doc_id, signature, agreement in zip(ids, signatures, agreements):
        peer = (
            pivot if agreement >= threshold + min_agreement - SIGNATURE_SIZE else None
        )
        yield doc_id, peer, *(
            (None, None) if agreement >= threshold else (node, signature)
        )


def _iter_connected_groups(
    n_members: int, is_match: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield connected components of two or more members, each with its lowest index first.

    Only pairs that are not yet connected are tested, so a cluster of duplicates takes linear time.
    """
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        group = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in group:
            if not len(unvisited):
                break
            match_mask = is_match(member, unvisited)
            group += unvisited[match_mask].tolist()
            unvisited = unvisited[~match_mask]
        if len(group) > 1:
            yield group


def _build_candidate_components(
    edges: DataFrame, shingle_counts: DataFrame, paths: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the `component` of each candidate `doc_id`, and a summary row per component.

    The summary has `n_rows`, `n_blocks` and a `hub`: the member with the lowest id or, if the
    component spans multiple blocks, the member with the most candidate edges.
    """
    components = connected_components(edges.withColumnRenamed("doc_id", "node"))
    members = edges.groupBy("doc_id").count().join(shingle_counts, "doc_id")
    members = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = stored(members.withColumn("component", F.coalesce("component", "doc_id")))
    n_blocks = _count_blocks(paths, F.lit(True))
    max_degree_doc = F.max_by("doc_id", F.struct("count", "doc_id"))
    hubs = members.groupBy("component").agg(
        F.count("*").alias("n_rows"),
        n_blocks.alias("n_blocks"),
        F.when(n_blocks > 1, max_degree_doc).otherwise(F.col("component")).alias("hub"),
    )
    return members.drop("count"), stored(hubs)


def _verify_components(
    members: DataFrame, hubs: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Return the `component` of each `node` connected to a lower id by exact Jaccard matches.

    Large candidate components are split into blocks, with the hub replicated to each. Documents
    that connect to the hub there (`_CORE`) need not be compared with each other. The second pass
    only compares block pairs that involve the remaining unmatched documents (`_STRAY`).
    """
    members = join_groups(members, hubs, "component")
    tile_columns = {
        "label": F.col("doc_id"),
        "tile": _assign_partitions("n_blocks", to_all="hub"),
    }
    edges = _compare_tiles(members.withColumns(tile_columns), paths)
    n_blocks = F.col("n_blocks")
    max_blocks = hubs.agg(F.max(n_blocks)).first()[0] or 0
    if max_blocks > 1:
        multi_block = members.where(n_blocks > 1).join(
            edges.toDF("doc_id", "label"), "doc_id", "left"
        )
        multi_block = stored(
            multi_block.drop("n_rows").withColumn(
                "label", F.coalesce("label", "doc_id")
            )
        )
        kind = F.when(F.col("label") == F.col("hub"), _CORE).otherwise(_STRAY)
        multi_block = multi_block.withColumn("kind", kind)
        if max_blocks > _BLOCK_COUNT_THRESHOLD:
            multi_block = stored(_flag_isolated_documents(multi_block, paths))
        edges = edges.union(
            _compare_tiles(_build_unmatched_block_pairs(multi_block, paths), paths)
        )
    return connected_components(edges)


def _count_blocks(paths: ChosenPathConfig, condition: Column) -> Column:
    """Return an aggregate expression counting the blocks needed for rows matching `condition`."""
    weight = F.greatest(
        "n_shingles", F.lit(paths.block_shingles // _MAX_BLOCK_DOCUMENTS)
    )
    capped_weight = F.least(weight, F.lit(paths.block_shingles))
    return F.ceil(F.sum(capped_weight * condition.cast("int")) / paths.block_shingles)


def _flag_isolated_documents(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Flag unmatched documents with too many unique shingles to match any other unmatched one.

    This avoids all-pairs comparison of documents that share only a licence or a template.
    """
    unmatched = members.where(
        (F.col("kind") == _STRAY) & (F.col("n_blocks") > _BLOCK_COUNT_THRESHOLD)
    )
    shingle_sets = map_rows(
        unmatched.select("hub", "doc_id", "text"),
        lambda hub, doc_id, text: [(hub, doc_id, paths.shingles(text).view(np.int64))],
        "hub long, doc_id long, shingles array<long>",
    )
    unique_shingle_counts = (
        shingle_sets.select("hub", "doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id"))
        .where(F.col("n_holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    is_isolated = 100 * F.col("n_own") > (100 - paths.threshold_percent) * F.col(
        "n_shingles"
    )
    kind = F.when(is_isolated, _LONER).otherwise(F.col("kind"))
    return members.join(unique_shingle_counts, "doc_id", "left").withColumn(
        "kind", kind
    )


def _build_unmatched_block_pairs(
    members: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Assign a `tile` to each block pair that may add a match. Block ids are ordered by `kind`."""
    kind, counts = F.col("kind"), F.col("counts")
    blocks_per_kind = F.array(
        *(_count_blocks(paths, kind == k) for k in (_CORE, _STRAY, _LONER))
    )
    sizes = members.groupBy("hub").agg(
        F.count("*").alias("n_rows"), blocks_per_kind.alias("counts")
    )
    offsets = list(
        accumulate((counts[_CORE], counts[_STRAY], counts[_LONER]), initial=F.lit(0))
    )

    def get_block_ids(first_kind: int, last_kind: int) -> Column:
        start = offsets[first_kind]
        end = offsets[last_kind + 1]
        return F.when(start < end, F.sequence(start, end - 1))

    block = F.array(*offsets)[kind] + F.pmod(F.xxhash64("doc_id"), counts[kind])
    partners = F.when(kind == _CORE, get_block_ids(_STRAY, _LONER))
    partners = partners.when(kind == _STRAY, get_block_ids(_CORE, _STRAY)).otherwise(
        get_block_ids(_CORE, _CORE)
    )
    tile = F.greatest("block", "partner") * offsets[-1] + F.least("block", "partner")
    return (
        join_groups(members, stored(sizes), "hub")
        .withColumns({"block": block, "partner": F.explode(partners)})
        .where(F.col("block") != F.col("partner"))
        .withColumn("tile", tile)
    )


def _compare_tiles(rows: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    compare = partial(_compare_shingle_sets, paths)
    schema = "node long, peer long"
    return stored(map_groups(rows, ["hub", "tile"], ["label", "text"], compare, schema))


def _compare_shingle_sets(
    paths: ChosenPathConfig, hub: int, tile: object, members: list
) -> Iterator[tuple]:
    """Yield edges from each matched group's labels to the hub if present, else to the lowest."""
    shingle_sets = [paths.shingles(text) for _, text in members]
    threshold_percent = paths.threshold_percent
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitsets = _build_shared_shingle_bitsets(shingle_sets, sizes)
    candidates = np.flatnonzero(
        100 * np.bitwise_count(bitsets).sum(1, np.int64) >= threshold_percent * sizes
    )
    bitsets, sizes = bitsets[candidates], sizes[candidates]

    def is_match(i: int, others: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[others] & bitsets[i]).sum(1, np.int64)
        return 100 * intersection >= threshold_percent * (
            sizes[others] + sizes[i] - intersection
        )

    for group in _iter_connected_groups(len(candidates), is_match):
        labels = {members[member][0] for member in candidates[group].tolist()}
        root = hub if hub in labels else min(labels)
        yield from ((label, root) for label in labels - {root})


def _build_shared_shingle_bitsets(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build a uint64 bitset row per set, with a bit for each shingle shared by two or more sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[shingle_ids]
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[shared_mask]
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (row_indices, bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets
