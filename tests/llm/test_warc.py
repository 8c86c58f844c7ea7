"""Tests for WARC I/O, using round trips and raw reads that bypass the library."""

import gzip
import hashlib
import re
from datetime import datetime, timezone
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from offerlens.llm import warc
from tests.llm.corpora import awkward, make_random_text


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def read(spark, path, **options):
    return warc.read_chunks(
        spark.createDataFrame([(path.as_uri(),)], ["path"]), **options
    )


def make_warc_record(payload, digest):
    block = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n" + payload
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <urn:test:1>\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_chunked_round_trip_preserves_edge_case_pages(spark, tmp_path, as_if_huge):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    custom_texts = (
        ["é" * 500] * 60 + ["a" * 999] * 2 + [fake_header, "b" * 4096, "b" * 4097]
    )
    docs_df, texts = awkward(spark, custom_texts)
    url = F.when(
        F.col("doc_id") % 2 == 0, "http://example.org/é x\r\nWARC-Type: forged"
    )
    pages_df = docs_df.withColumn("url", url).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    manifest_df = warc.write_pages(
        pages_df, str(tmp_path / "a b"), chunk_bytes=4096, archive_bytes=2000
    )
    assert manifest_df.count() > 8
    assert manifest_df.agg(F.sum("n_records")).first()[0] == len(texts)

    chunks_df = warc.read_chunks(manifest_df, chunk_bytes=1000)
    page_chunks_df = chunks_df.withColumn("page_id", warc.written_id("record_id"))
    payloads = dict.fromkeys(texts, b"")
    for chunk in page_chunks_df.orderBy("chunk_no").collect():
        payload_prefix = payloads[chunk.page_id] = payloads[chunk.page_id] + chunk.data
        assert len(chunk.data) <= 1000
        assert (chunk.end_offset, chunk.digest) == (
            len(payload_prefix),
            sha1(payload_prefix),
        )
    revisit_ids = range(59)
    assert payloads == {
        page_id: b"" if page_id in revisit_ids else texts[page_id].encode()
        for page_id in texts
    }

    id_columns = map(warc.written_id, ["record_id", "refers_to"])
    records_df = warc.resolve_records(chunks_df).select(
        *id_columns, "payload_bytes", "payload_digest", "url"
    )
    escaped_url = "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    assert {row[0]: row[1:] for row in records_df.collect()} == {
        page_id: (
            59 if page_id in revisit_ids else None,
            len(text.encode()),
            sha1(text.encode()),
            warc.UNKNOWN_URI if page_id % 2 else escaped_url,
        )
        for page_id, text in texts.items()
    }


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(7, "http://example.org/", "abc")], ["page_id", "url", "html"]
    )
    captured_at = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)
    (uri, _, _), *_ = warc.write_pages(
        pages_df, str(tmp_path), captured_at=captured_at
    ).collect()
    with gzip.open(unquote(urlparse(uri).path)) as archive:
        header, block = archive.read().decode().split("\r\n\r\n", 1)
    assert re.sub("[0-9a-f]{32}", "capture", header).split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:offerlens:capture:7>",
        "WARC-Date: 2025-03-03T12:00:00Z",
        "WARC-Target-URI: http://example.org/",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block) - 4}",
    ]
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\nabc\r\n\r\n"
    )


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    path = tmp_path / "other.warc"
    path.write_bytes(make_warc_record(b"hello", sha1(b"hello")))
    rows = (
        read(spark, path, chunk_bytes=3)
        .select("record_id", "data", "is_last")
        .collect()
    )
    assert rows == [("<urn:test:1>", b"hel", False), ("<urn:test:1>", b"lo", True)]


@pytest.mark.parametrize("damage", ["cut.warc", "cut.warc.gz", "altered.warc"])
def test_read_raises_on_corrupt_archive(spark, tmp_path, damage):
    # Simulate corruption by truncating the archive or altering its payload.
    payload = make_random_text(1, 200).encode()
    valid_record = make_warc_record(payload, sha1(payload))
    corrupt_archives = {
        "cut.warc": valid_record[:-50],
        "cut.warc.gz": gzip.compress(valid_record)[:-50],
        "altered.warc": make_warc_record(payload.upper(), sha1(payload)),
    }
    (tmp_path / damage).write_bytes(corrupt_archives[damage])
    with pytest.raises(Exception, match=f"{damage} is damaged"):
        read(spark, tmp_path / damage).collect()
