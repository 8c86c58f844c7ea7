"""Read and write WARC 1.1 archives using a table of payload chunks.

A payload may exceed a task's memory, so it is split across the rows of a *chunk table*. Each row
has `record_id`, `chunk_no`, `data`, the cumulative byte count `end_offset` and the running SHA-1
hex `digest`, both including that chunk. The `is_last` row therefore describes the full payload.
An empty payload has one empty chunk. Both the writer and the reader stream chunks.

Executors open the archives directly through PyArrow filesystems.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.corpus import deduplicate_by_key, utf8
from offerlens.llm.tasks import join_groups, map_partitions, map_rows, stored
from offerlens.operators.newest import one_per_key
from offerlens.operators.skew import repartition_by_keys
from offerlens.session import get_shuffle_parallelism
from offerlens.sources.folders import qualify_path
from offerlens.sources.stored import StoredTable

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"

_MAX_LINE_BYTES = 1 << 20
_CHUNK_SCHEMA = (
    "chunk_no long, data binary, end_offset long, digest string, is_last boolean"
)
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, refers_to string"
)


def write_pages(
    pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, **options
) -> DataFrame:
    """Archive `pages` (`page_id`, `url`, `html`) with `write_archives`, encoding HTML as UTF-8.

    Null `html` is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    maximum `html`. Other columns are ignored. Empty input produces no archives.
    """
    record_id = F.col("page_id").cast("long").alias("record_id")
    records = deduplicate_by_key(
        pages.select(record_id, utf8("url"), utf8("html")), "record_id", "html"
    )
    chunks = chunk_payloads(records.select("record_id", "html"), chunk_bytes)
    return write_archives(records.select("record_id", "url"), chunks, folder, **options)


def chunk_payloads(payloads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split (long id, binary payload) rows into a chunk table."""

    def split_payload(record_id: int, payload: bytes) -> Iterator[tuple]:
        for chunk in _iter_chunks(io.BytesIO(payload), len(payload), chunk_bytes):
            yield record_id, *chunk

    return map_rows(payloads, split_payload, f"record_id long, {_CHUNK_SCHEMA}")


def write_archives(
    targets: DataFrame,
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of `targets` (`record_id`, `url`), with its payload from `chunks`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest id is written as a
    response and the rest as revisits that refer to it. Each WARC id ends in a colon and the
    `record_id`; a missing URL becomes `UNKNOWN_URI`. Each record is a separate gzip member, and
    files roll over once they reach `archive_bytes`.

    Returns the manifest (`path`, `n_records`, `n_bytes`), also stored at `<folder>/manifest`.
    Read only the files it lists, since failed tasks may leave orphaned files behind.
    """
    spark = targets.sparkSession
    last_chunks = chunks.where("is_last").select("record_id", "end_offset", "digest")
    headers = stored(
        targets.select("record_id", utf8("url")).join(last_chunks, "record_id")
    )
    originals = stored(
        headers.where(F.col("end_offset") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.struct("record_id", "url")).alias("original"),
        )
        .where(F.col("n_rows") > 1)
    )
    refers_to = F.nullif(F.col("original.record_id"), F.col("record_id")).alias(
        "refers_to"
    )
    headers = join_groups(headers, originals, "digest", "left").select(
        *headers.columns, refers_to, F.col("original.url").alias("refers_to_url")
    )
    bodies = repartition_by_keys(
        chunks.select("record_id", "chunk_no", "data"), "record_id"
    )
    record_chunks = repartition_by_keys(headers, "record_id").join(bodies, "record_id")
    writer = _ArchiveWriter(
        qualify_path(spark, folder),
        uuid.uuid4().hex,
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        content_type,
        archive_bytes,
    )
    manifest = map_partitions(
        record_chunks.sortWithinPartitions("record_id", "chunk_no").select(
            *_RecordHeader._fields, "data"
        ),
        writer.write_partition,
        "path string, n_records long, n_bytes long",
    )
    return StoredTable(spark, f"{folder}/manifest").replace(manifest)


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the `.warc` or `.warc.gz` files at the URIs in the `path` column into a chunk table.

    Each chunk also has its record's `path`, `record_type`, `url` and `refers_to`, and
    `record_id` is the WARC id. The payload of an HTTP record excludes the HTTP headers. The read
    fails on a truncated file or a response with a SHA-1 mismatch.
    """
    paths = (
        archives.select("path")
        .distinct()
        .repartition(get_shuffle_parallelism(archives.sparkSession))
    )
    return map_rows(
        paths, partial(_read_archive, chunk_bytes), f"{_RECORD_SCHEMA}, {_CHUNK_SCHEMA}"
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_chunks`, with `payload_bytes` and `payload_digest`.

    Revisits take both values from the referenced record, or get nulls if it was not read.
    """
    payload = F.struct(
        F.col("end_offset").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
    )
    record_columns = ["path", "record_id", "record_type", "url", "refers_to"]
    records = stored(
        chunks.where("is_last").select(*record_columns, payload.alias("payload"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload")
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"), "payload"
    ).join(revisits.groupBy("refers_to").agg(F.count("*").alias("n_rows")), "refers_to")
    originals = stored(one_per_key(originals, ["refers_to"]))
    revisits = join_groups(revisits, originals, "refers_to", "left").drop("n_rows")
    return non_revisits.unionByName(revisits).select(*record_columns, "payload.*")


def written_id(warc_id: str) -> Column:
    """Extract the original `record_id` from a column of WARC ids written by `write_archives`."""
    return F.regexp_extract(warc_id, r"^<urn:offerlens:\w+:(-?\d+)>$", 1).try_cast(
        "long"
    )


class _RecordHeader(NamedTuple):
    record_id: int
    url: bytes
    end_offset: int
    digest: str
    refers_to: int | None
    refers_to_url: bytes | None


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    capture: str
    date: str
    content_type: str
    archive_bytes: int

    def write_partition(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        records = groupby(rows, lambda row: row[:-1])
        for first_record in records:
            # Use unique file names so two task attempts never write to the same file.
            uri = f"{self.folder}/{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            fs, path = _resolve_filesystem(uri)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(path, compression=None) as archive:
                for header, chunks in chain([first_record], records):
                    self._write_record(
                        archive, _RecordHeader(*header), (chunk[-1] for chunk in chunks)
                    )
                    n_records += 1
                    if (n_bytes := archive.tell()) >= self.archive_bytes:
                        break
            yield uri, n_records, n_bytes

    def _write_record(
        self, archive: BinaryIO, header: _RecordHeader, chunks: Iterator[bytes]
    ) -> None:
        compressor = zlib.compressobj(level=4, wbits=zlib.MAX_WBITS | 16)
        payload = chunks if header.refers_to is None else ()
        for data in chain([self._header(header)], payload, [b"\r\n\r\n"]):
            archive.write(compressor.compress(data))
        archive.write(compressor.flush())

    def _header(self, header: _RecordHeader) -> bytes:
        is_response = header.refers_to is None
        http_header = _build_header_block(
            "HTTP/1.1 200 OK",
            {"Content-Type": self.content_type, "Content-Length": header.end_offset},
        )
        fields = {
            "WARC-Type": "response" if is_response else "revisit",
            "WARC-Record-ID": self._warc_id(header.record_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_target_uri(header.url),
            "WARC-Payload-Digest": f"sha1:{_hex_to_base32(header.digest)}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http_header)
            + (header.end_offset if is_response else 0),
        }
        if not is_response:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._warc_id(header.refers_to),
                "WARC-Refers-To-Target-URI": _encode_target_uri(header.refers_to_url),
                "WARC-Refers-To-Date": self.date,
            }
        return _build_header_block("WARC/1.1", fields) + http_header

    def _warc_id(self, record_id: int) -> str:
        return f"<urn:offerlens:{self.capture}:{record_id}>"


def _build_header_block(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _encode_target_uri(url: bytes) -> str:
    """Percent-encode invalid URI characters, including any that could terminate a header."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") or UNKNOWN_URI


def _hex_to_base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _iter_chunks(stream: BinaryIO, n_bytes: int, chunk_bytes: int) -> Iterator[tuple]:
    digest = hashlib.sha1(usedforsecurity=False)
    offset = 0
    for chunk_no in count():
        size = min(chunk_bytes, n_bytes - offset)
        if size < 0 or len(data := stream.read(size)) < size:
            raise ValueError("A record is shorter than its header says")
        digest.update(data)
        offset += size
        yield chunk_no, data, offset, digest.hexdigest(), offset == n_bytes
        if offset == n_bytes:
            return


def _read_archive(chunk_bytes: int, uri: str) -> Iterator[tuple]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        (uri, *row) for row in _read_record(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError("A record does not begin with a WARC version")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise ValueError(f"{uri} is damaged: {exc}") from exc


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    fields = _read_header_fields(stream)
    n_bytes = int(fields.get("content-length", ""))
    if fields.get("content-type", "").lower().startswith("application/http"):
        while n_bytes > 0 and (line := stream.readline(min(n_bytes, _MAX_LINE_BYTES))):
            n_bytes -= len(line)
            if not line.strip():
                break
    field_names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    record = [fields.get(name) for name in field_names]
    for *chunk, digest, is_last in _iter_chunks(stream, n_bytes, chunk_bytes):
        yield *record, *chunk, digest, is_last
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    is_full_response = (
        fields.get("warc-type") == "response" and "warc-truncated" not in fields
    )
    if (
        is_full_response
        and algorithm == "SHA1"
        and expected_digest not in (_hex_to_base32(digest), digest.upper())
    ):
        raise ValueError(f"The payload of {record[0]} does not match its digest")


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip():
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
