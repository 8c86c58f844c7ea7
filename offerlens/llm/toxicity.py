"""Scoring toxicity by how much better a text compresses with a toxic than an ordinary dictionary.

Toxic and ordinary documents differ in a few words per hundred, so dictionaries of their commonest
strings come out alike. Training therefore picks by contrast. The toxic dictionary holds the word
stems that toxic documents use far more often. The ordinary one holds the stems that ordinary
documents favour, and the parts of toxic stems that they use too, so that a harmless look-alike
saves as many bytes with either dictionary. A window of text is flagged if it is shorter by some
margin with the toxic dictionary. The margin, and the curve from flagged windows to a probability,
are calibrated on documents that the dictionaries have not seen. So is the evidence that a stem
needs: in a large vocabulary many rare words look typical by chance, and their parts match any text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import ahocorasick
import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.corpus import WORD_NORMALIZATION_TABLE, get_document_texts
from offerlens.llm.hashing import hash_ngrams, word_hashes
from offerlens.llm.tasks import map_partitions, map_rows, stored
from offerlens.operators.newest import get_latest_per_key
from offerlens.operators.skew import repartition_by_keys

REJECTION_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 8000
MAX_STEMS = 2000
STEM_BYTE_LENGTHS = range(5, 13)
# A stem's rate must be this many times the other class's, with a G statistic this high.
MIN_RATE_RATIO, MIN_EVIDENCE = 12, 18
EVIDENCE_LEVELS = (MIN_EVIDENCE, 2 * MIN_EVIDENCE, 4 * MIN_EVIDENCE)
MARGINS = (1, 2, 3, 4)

# Zstandard stores fewer than 64 literals as they are, so every matched byte shows in the length.
WINDOW_BYTES = 60
_STRIDE = WINDOW_BYTES - STEM_BYTE_LENGTHS[-1] + 1
_MIN_MATCH = 4
# Without something to compress, a window this short would be stored raw whatever it matches.
_PADDING = bytes(40)
# Where few labels leave the curve open, it leans towards flagged windows meaning toxic text.
_PRIOR_WEIGHTS, _RIDGE = (0.0, 1.0, 1.0), 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw-content dictionaries, the `margin` in bytes, and the logistic curve's `weights`."""

    toxic: bytes
    ordinary: bytes
    margin: int = MARGINS[0]
    weights: Sequence[float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Learn from at most `max_training_rows` labelled documents, drawn by a hash of the id.

        `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and a document with
        both labels is toxic. With no labels, or none toxic, the model rejects nothing.
        """
        sample = _build_training_sample(
            get_document_texts(documents), labels, max_training_rows
        )
        held_out = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
        unseen = sample.where(held_out).select("toxic", "text")

        @cache
        def counts(dictionaries: tuple[bytes, bytes]) -> list[tuple]:
            return sorted(
                cls(*dictionaries)._flag_counts(unseen, "toxic int").collect()
            )

        trials = _train_dictionaries(sample.where(~held_out), EVIDENCE_LEVELS)
        curves = {level: _calibrate(counts(trial)) for level, trial in trials.items()}
        level = min(
            trials, key=lambda level: _log_loss(counts(trials[level]), *curves[level])
        )
        # The whole sample gives other dictionaries, which the curve need not suit.
        candidates = (_train_dictionaries(sample, [level])[level], trials[level])
        best = min(candidates, key=lambda pair: _log_loss(counts(pair), *curves[level]))
        return cls(*best, *curves[level])

    def score(self, documents: DataFrame) -> DataFrame:
        """Per document: `doc_id`, `n_windows`, `n_flagged`, and the probability `score`.

        Windows cover the whole text. A null or empty text has none and scores like a short clean
        one; equal texts score alike. Rows without an id are left out, rows that share one count
        once with their greatest text, other columns are ignored, and no rows give no rows.
        """
        counts = self._flag_counts(get_document_texts(documents), "doc_id long")
        n_windows = F.col("n_windows")
        n_flagged = F.col("flagged")[MARGINS.index(self.margin)]
        features = _build_features(n_windows, n_flagged, F.log1p)
        logit = sum(weight * feature for weight, feature in zip(self.weights, features))
        score = (1 / (1 + F.exp(-logit))).alias("score")
        return counts.select("doc_id", n_windows, n_flagged.alias("n_flagged"), score)

    def _flag_counts(self, rows: DataFrame, key: str) -> DataFrame:
        """For (key, text) rows: `n_windows`, and how many are `flagged` at each of `MARGINS`."""
        return map_partitions(
            rows, self._count, f"{key}, n_windows long, flagged array<long>"
        )

    def _count(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        toxic = _build_compressor(self.toxic).compress
        ordinary = _build_compressor(self.ordinary).compress
        for key, text in rows:
            folded = _normalize_text(text)
            starts = range(0, len(folded) - 2, _STRIDE)
            windows = (
                folded[start : start + WINDOW_BYTES] + _PADDING for start in starts
            )
            savings = (len(ordinary(window)) - len(toxic(window)) for window in windows)
            gains = [saving for saving in savings if saving > 0]
            yield key, len(starts), [
                sum(gain >= margin for gain in gains) for margin in MARGINS
            ]


def is_held_out() -> Column:
    """Whether a row's `doc_id` is in the quarter whose labels are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _normalize_text(text: bytes) -> bytes:
    """The words of a text in lower case, each between single spaces."""
    return b" %b " % b" ".join(text.translate(WORD_NORMALIZATION_TABLE).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=_MIN_MATCH,
        window_log=19,
        hash_log=14,
        chain_log=14,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _build_training_sample(
    corpus: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Labelled texts, with near copies mostly left out: their every word would look typical."""
    toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    known = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(toxic).dropna()
    )
    known = known.join(corpus.select("doc_id"), "doc_id", "left_semi")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = corpus.join(F.broadcast(drawn), "doc_id")
    rows = map_rows(
        rows, _with_minhash, "doc_id long, text binary, toxic int, family long"
    )
    return stored(
        repartition_by_keys(
            get_latest_per_key(rows, ["family", "toxic"], ["doc_id"]), "doc_id"
        )
    )


def _with_minhash(doc_id: int, text: bytes, toxic: int) -> Iterator[tuple]:
    """Near copies are likely to share the least hash of their five-word runs."""
    words = _normalize_text(text).split() or [b""]
    family = hash_ngrams(word_hashes(words), min(5, len(words))).view(np.int64).min()
    yield doc_id, text, toxic, int(family)


def _train_dictionaries(
    sample: DataFrame, levels: Sequence[int]
) -> dict[int, tuple[bytes, bytes]]:
    """For each level of evidence, the contents of the toxic and of the ordinary dictionary."""
    words = map_rows(
        sample.select("toxic", "text"),
        _extract_vocabulary,
        "toxic int, words array<binary>",
    )
    counts = stored(
        words.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    )
    stems = _find_discriminative_stems(counts)
    contents = cache(partial(_build_dictionary_contents, counts))
    return {
        level: contents(
            tuple((stem, kind) for stem, kind, evidence in stems if evidence >= level)
        )
        for level in levels
    }


def _build_dictionary_contents(
    counts: DataFrame, stems: Sequence[tuple[bytes, bool]]
) -> tuple[bytes, bytes]:
    """The two dictionaries. Of stems that begin with one another, the first is taken."""
    toxic, ordinary = [], []
    for stem, marks_toxic in stems:
        own = toxic if marks_toxic else ordinary
        if not any(stem.startswith(other) or other.startswith(stem) for other in own):
            own.append(stem)
    if toxic:
        ordinary_words = counts.where(F.col("ordinary") > 0).select("word")
        parts = map_partitions(
            ordinary_words, partial(_find_used_substrings, toxic), "part binary"
        )
        ordinary += sorted(bytes(row.part) for row in parts.distinct().collect())
    # No folded text has a line feed, and Zstandard does not match the last bytes of a dictionary.
    return tuple(b"\n".join([b"", *stems, b"\n" * 16]) for stems in (toxic, ordinary))


def _extract_vocabulary(toxic: int, text: bytes) -> Iterator[tuple]:
    yield toxic, [b" %b " % word for word in set(_normalize_text(text).split())]


def _find_discriminative_stems(counts: DataFrame) -> list[tuple[bytes, bool, float]]:
    """The starts of words that mark a class, as (stem, whether toxic, evidence), best first."""
    n_toxic, n_ordinary = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not (n_toxic and n_ordinary):
        return []
    word = F.col("word")
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    starts = F.array_distinct(
        F.array(*(F.substring(word, 1, size) for size in STEM_BYTE_LENGTHS))
    )
    stems = (
        counts.where(F.length(word) >= STEM_BYTE_LENGTHS[0])
        .select(F.explode(starts).alias("stem"), toxic, ordinary)
        .groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(ordinary).alias("ordinary"))
    )

    def surprise(count: Column, total: int) -> Column:
        expected = (toxic + ordinary) * (total / (n_toxic + n_ordinary))
        return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0)

    evidence = surprise(toxic, n_toxic) + surprise(ordinary, n_ordinary)
    is_toxic = toxic / n_toxic >= MIN_RATE_RATIO * (ordinary + 0.5) / n_ordinary
    is_ordinary = ordinary / n_ordinary >= MIN_RATE_RATIO * (toxic + 0.5) / n_toxic
    typical = stems.where((evidence >= MIN_EVIDENCE) & (is_toxic | is_ordinary))
    best = typical.orderBy(evidence.desc(), F.length("stem").desc(), "stem")
    rows = best.select("stem", is_toxic, evidence).take(MAX_STEMS)
    return [(bytes(stem), *figures) for stem, *figures in rows]


def _find_used_substrings(
    stems: list[bytes], words: Iterator[tuple]
) -> Iterator[tuple]:
    """The proper parts of `stems`, long enough to be matched, that occur in some of `words`."""
    parts = ahocorasick.Automaton()
    for stem in stems:
        for size in range(_MIN_MATCH, len(stem)):
            for start in range(len(stem) - size + 1):
                part = stem[start : start + size]
                parts.add_word(part.decode("latin-1"), part)
    parts.make_automaton()
    yield from {
        (part,) for (word,) in words for _, part in parts.iter(word.decode("latin-1"))
    }


def _build_features(n_windows, n_flagged, log1p) -> tuple:
    """The terms of the logistic curve, as columns or as arrays."""
    return 1.0, log1p(n_flagged), log1p(100 * n_flagged / (n_windows + 4))


def _calibrate(counts: list[tuple]) -> tuple[int, tuple[float, ...]]:
    """The margin whose curve fits the (toxic, n_windows, flagged) rows best, and that curve."""
    fits = [
        (
            margin,
            tuple(
                _fit_logistic_regression(
                    *_build_features_and_labels(counts, margin)
                ).tolist()
            ),
        )
        for margin in MARGINS
    ]
    return min(fits, key=lambda fit: _log_loss(counts, *fit))


def _log_loss(counts: list[tuple], margin: int, weights: Sequence[float]) -> float:
    """The log loss of a curve on (toxic, n_windows, flagged) rows."""
    terms, toxic = _build_features_and_labels(counts, margin)
    return np.logaddexp(0, (1 - 2 * toxic) * (terms @ weights)).sum()


def _build_features_and_labels(
    counts: list[tuple], margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """The curve's terms at one margin, and the outcomes."""
    # One imagined clean document keeps the curve defined when there is little or nothing to fit.
    toxic, n_windows, flagged = map(np.array, zip((0, 0, [0] * len(MARGINS)), *counts))
    features = _build_features(n_windows, flagged[:, MARGINS.index(margin)], np.log1p)
    return np.column_stack(np.broadcast_arrays(*features)), toxic


def _fit_logistic_regression(terms: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Ridge logistic regression, by Newton steps of length 1 at most."""
    weights = np.zeros(terms.shape[1])
    ridge = _RIDGE * np.eye(terms.shape[1])
    for _ in range(200):
        chances = np.exp(-np.logaddexp(0, -terms @ weights))
        slope = terms.T @ (chances - outcomes) + ridge @ (weights - _PRIOR_WEIGHTS)
        step = np.linalg.solve(
            terms.T * (chances * (1 - chances)) @ terms + ridge, slope
        )
        if (size := np.linalg.norm(step)) < 1e-8:
            return weights
        weights -= step / (1 + size)
    raise ArithmeticError("The calibration did not converge")
