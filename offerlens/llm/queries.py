"""Reports that apply each corpus operator to a whole table, with one row per input row or piece.

The reports contain digests instead of full text, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import warc
from offerlens.llm.corpus import read_table
from offerlens.llm.decontamination import find_contamination
from offerlens.llm.host_quality import evaluate_document_quality
from offerlens.llm.line_dedup import deduplicate_lines
from offerlens.llm.maximal_repeats import remove_repeats
from offerlens.llm.near_duplicates import ChosenPathConfig, find_near_duplicate_groups
from offerlens.llm.packing import CAPACITY, pack_pieces
from offerlens.llm.secret_scan import BASE_RULES, BlobLedger
from offerlens.llm.substring_dedup import remove_duplicate_substrings
from offerlens.llm.tokens import tokenize_documents
from offerlens.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel, is_held_out
from offerlens.session import new_scratch_path


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(documents, ChosenPathConfig(shingle_words=2))


def secret_findings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Reruns with the same `output` scan only new content."""
    ledger = BlobLedger(spark, output or new_scratch_path(spark, "blob-ledger"))
    findings = F.col("findings")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings_col: Column) -> Column:
        spans = F.transform(
            findings_col, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(findings).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it and its host pass the checks."""
    return evaluate_document_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and report each record's metadata."""
    pages = read_table(spark, folder, "pages")
    manifest = warc.write_pages(pages, output or new_scratch_path(spark, "warc"))
    return warc.resolve_records(warc.read_chunks(manifest)).select(
        warc.written_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.written_id("refers_to").alias("refers_to"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report on each document after removing lines that appear in an earlier document."""
    result = deduplicate_lines(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id", "n_lines", "n_dropped", _retained_text_digest("text")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each tokenized document piece in the packed training sequences."""
    pieces = tokenize_documents(read_table(spark, folder, "documents"), CAPACITY)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def copied_words(spark: SparkSession, folder: str) -> DataFrame:
    """Report on each document after removing 20-word spans that have an earlier occurrence."""
    result = remove_duplicate_substrings(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", _retained_text_digest("text")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out 25% of labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    scores = ToxicityModel.fit(documents, labels.where(~is_held_out())).score(documents)
    predicted = (F.col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report on each document after removing 400-byte substrings that occur more than once."""
    result = remove_repeats(read_table(spark, folder, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return result.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _retained_text_digest("kept")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _retained_text_digest(column: str) -> Column:
    return F.sha2(column, 256).alias("kept_sha256")
