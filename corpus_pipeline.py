"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the corpus directory, which also
contains `labels` and `benchmark`. All stages except the last preserve their input columns,
regardless of name. Every stage treats null text as empty, drops rows with a null `doc_id`,
deduplicates on `doc_id` by keeping the maximum text, and returns no rows for empty input.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    read_table,
    exclude_documents,
)
from offerlens.llm.decontamination import find_contamination
from offerlens.llm.line_dedup import deduplicate_lines
from offerlens.llm.near_duplicates import find_near_duplicate_groups
from offerlens.llm.packing import CAPACITY, pack_pieces, assemble_sequences
from offerlens.llm.tasks import stored
from offerlens.llm.tokens import tokenize_documents
from offerlens.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel, is_held_out
from offerlens.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    model = ToxicityModel.fit(read_table(spark, sf_dir, "documents"), labels)
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, model.score(docs).where(F.col("score") >= REJECTION_THRESHOLD)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower ID, and update `n_chars`.

    A document is dropped only if this removes all of its words. Documents that already had no
    words are kept.
    """
    docs = deduplicate_by_key(docs)
    edits = (
        deduplicate_lines(docs).where(F.col("n_dropped") > 0).select("doc_id", "text")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        stored(edits), "doc_id", "left"
    )
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    should_keep = F.isnull("text") | F.col("text").rlike(WORD_PATTERN)
    return joined.where(should_keep).select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (at least 80% five-word shingle overlap)."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, find_near_duplicate_groups(docs).where(~F.col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the corpus benchmark."""
    docs = deduplicate_by_key(docs)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return exclude_documents(
        docs, find_contamination(docs, benchmark).where("contaminated")
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its checksum, sequence position and token `ids`."""
    return pack_pieces(tokenize_documents(docs, CAPACITY)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
