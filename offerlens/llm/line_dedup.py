"""Incremental line-level deduplication across documents.

Hashes of previously seen lines are stored in levelled, sorted runs, as in a log-structured merge
(LSM) tree (O'Neil et al., 1996). Each run is a Parquet table bucketed and sorted by hash, so a
sort-merge join against the runs shuffles only the incoming batch.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from offerlens.llm.corpus import get_document_texts
from offerlens.llm.tasks import map_rows, stored
from offerlens.session import new_scratch_path, get_shuffle_parallelism
from offerlens.sources.folders import list_complete_folders, qualify_path

MIN_KEY_LENGTH = 10

_RUN_SCHEMA = "hash binary, doc_id long"
_RUN_NAME = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+$")


class IndexRun(NamedTuple):
    """A run of line hashes first seen in batches `first` to `last`, with their owning `doc_id`."""

    level: int
    first: int
    last: int
    n_buckets: int
    folder: str


@dataclass(frozen=True)
class LineIndex:
    """An LSM index at `path` that compacts `fan_in` runs of a level into one run of the next.

    Storage is append-only: a run is active from when it is fully written until a higher-level run
    covers its batches. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    fan_in: int = 3
    min_key_length: int = MIN_KEY_LENGTH

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("Compaction needs at least two runs")

    def deduplicate(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate as in `deduplicate_lines`, also dropping lines seen in earlier batches.

        Batches must arrive in ascending order, and each document must belong to a single batch.
        The operation is idempotent: replaying a batch gives the same result and adds no entries.
        """
        corpus = get_document_texts(documents)
        lines = _build_line_hashes(corpus, self.min_key_length)
        self.add(lines, batch_id)
        batch_runs = [run for run in self.runs() if run.first <= batch_id <= run.last]
        return _drop_duplicate_lines(corpus, lines, self.read(batch_runs))

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Write any `lines` (`hash`, `doc_id`) not yet indexed to a new run, then compact."""
        runs = self.runs()
        if not any(run.first <= batch_id <= run.last for run in runs):
            if batch_id < (runs[-1].last if runs else 0):
                raise ValueError(f"Batch {batch_id} is out of order")
            new_lines = lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
            for run in runs:
                new_lines = new_lines.join(
                    self.bucketed(run).hint("merge"), "hash", "left_anti"
                )
            self._write(new_lines, 0, batch_id, batch_id)
        self._compact()

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        folders = list_complete_folders(self.spark, f"{self.path}/level*")
        all_runs = [
            IndexRun(*map(int, _RUN_NAME.search(folder).groups()), folder)
            for folder in folders
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def read(self, runs: list[IndexRun]) -> DataFrame:
        """Read the given runs into a single DataFrame."""
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(run.folder for run in runs)
        )

    def bucketed(self, run: IndexRun) -> DataFrame:
        """Read a run as a bucketed table so that joins on `hash` do not shuffle it."""
        table = f"lines_{uuid.uuid4().hex}"
        location = run.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash)"
            f" SORTED BY (hash) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"
        )
        df = self.spark.table(table)
        self._forget(table)
        return df

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self.fan_in :]) == self.fan_in:
            if latest_runs[0].level != latest_runs[-1].level:
                break
            self._write(
                self.read(latest_runs),
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )

    def _write(
        self, df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        n_buckets = get_shuffle_parallelism(self.spark)
        table = f"lines_{uuid.uuid4().hex}"
        name = f"level{level}-batches{first_batch}to{last_batch}-buckets{n_buckets}-{table}"
        # Qualify the path, as the catalog resolves relative paths against the warehouse directory.
        folder = unquote(qualify_path(self.spark, f"{self.path}/{name}"))
        writer = df.repartition(n_buckets, "hash").write.format("parquet")
        writer.bucketBy(n_buckets, "hash").sortBy("hash").saveAsTable(
            table, path=folder
        )
        self._forget(table)

    def _forget(self, table: str) -> None:
        """Drop an external table, keeping its files. Spark needs it only for bucketing metadata."""
        self.spark.sql(f"DROP TABLE {table}")


def deduplicate_lines(
    documents: DataFrame, min_key_length: int = MIN_KEY_LENGTH, n_batches: int = 4
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the lowest `doc_id`.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. Lines shorter than `min_key_length` characters are always kept, as are
    duplicates within the owning document. The corpus is loaded into a new `LineIndex` in
    `n_batches` id ranges; batching does not affect the result. Returns one row per document with
    `doc_id`, `n_lines`, `n_dropped` and the remaining `text`.

    Null or empty text counts as one empty line. Rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the greatest text, and other columns are ignored. Empty input
    returns an empty result.
    """
    spark = documents.sparkSession
    corpus = get_document_texts(documents)
    lines = _build_line_hashes(corpus, min_key_length)
    index = LineIndex(
        spark, new_scratch_path(spark, "line-index"), min_key_length=min_key_length
    )
    quantiles = [i / n_batches for i in range(n_batches)]
    start_ids = (
        lines.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    )
    boundaries = sorted(set(start_ids[1:]))
    doc_id = F.col("doc_id")
    for batch_id, (low, high) in enumerate(pairwise([None, *boundaries, None])):
        batch_lines = lines if low is None else lines.where(doc_id >= low)
        index.add(
            batch_lines if high is None else batch_lines.where(doc_id < high), batch_id
        )
    return _drop_duplicate_lines(corpus, lines, index.read(index.runs()))


def _build_line_hashes(corpus: DataFrame, min_key_length: int) -> DataFrame:
    """Return `doc_id`, `line_no` and a 128-bit `hash` for each line meeting the minimum length."""
    schema = "doc_id long, hashes array<binary>"
    hashed = map_rows(corpus, partial(_hash_lines, min_key_length), schema)
    lines = hashed.select("doc_id", F.posexplode("hashes").alias("line_no", "hash"))
    return stored(lines.where(F.col("hash").isNotNull()))


def _hash_lines(min_length: int, doc_id: int, text: bytes) -> Iterator[tuple]:
    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        )

    keys = map(bytes.strip, text.lower().split(b"\n"))
    yield doc_id, [
        xxh3_128_digest(key) if meets_min_length(key) else None for key in keys
    ]


def _drop_duplicate_lines(
    corpus: DataFrame, lines: DataFrame, line_owners: DataFrame
) -> DataFrame:
    # Including `doc_id` in the join key spreads frequent lines across tasks, avoiding skew.
    duplicates = lines.join(line_owners, ["hash", "doc_id"], "left_anti")
    lines_to_drop = duplicates.groupBy("doc_id").agg(F.collect_list("line_no"))
    schema = "doc_id long, n_lines long, n_dropped long, text binary"
    result = map_rows(corpus.join(lines_to_drop, "doc_id", "left"), _drop_lines, schema)
    return result.withColumn("text", F.col("text").cast("string"))


def _drop_lines(
    doc_id: int, text: bytes, numbers: np.ndarray | None
) -> Iterator[tuple]:
    lines = text.split(b"\n")
    drop_indices = set(() if numbers is None else numbers.tolist())
    retained_lines = [
        line for line_no, line in enumerate(lines) if line_no not in drop_indices
    ]
    yield doc_id, len(lines), len(drop_indices), b"\n".join(retained_lines)
