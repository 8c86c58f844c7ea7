"""Read corpus tables and apply the input rules shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tasks import stored
from offerlens.operators.newest import get_latest_per_key
from offerlens.operators.skew import fits_broadcast

# Matches a whitespace-delimited word, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Table for `bytes.translate`: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder: `documents`, `pages`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest `content_col` for each key.

    Keys are checked first, so the content is shuffled only if there are duplicates.
    """
    df = df.where(F.col(key_col).isNotNull())
    if df.groupBy(key_col).count().where(F.col("count") > 1).isEmpty():
        return df
    row_structs = df.select(key_col, F.struct("*").alias("row"))
    order_cols = [F.col("row")[content_col], F.xxhash64(F.col("row").cast("string"))]
    return get_latest_per_key(row_structs, [key_col], order_cols).select("row.*")


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document, with `doc_id` as a long and `text` as UTF-8 bytes."""
    return deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), utf8("text"))
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti join `documents` with `rejected` on `doc_id`, preserving all document columns."""
    rejected_ids = stored(rejected.select("doc_id"))
    rejected_ids = (
        F.broadcast(rejected_ids) if fits_broadcast(rejected_ids) else rejected_ids
    )
    return documents.join(
        rejected_ids, documents["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
