"""Write pages as WARC 1.1 archives and read individual records back by byte range.

Each record is a separate gzip member. Payloads are deduplicated: one page gets a response record,
and other pages with the same payload get a revisit record referencing it. An archive folder holds:

    warc/        the .warc.gz files
    captures/    a Parquet table of record locations; only files listed here belong to the archive
    index/       the index written by `capture_index`

A retried task writes new files, and only a successful task's captures are committed, so a lost
executor can leave orphaned files but never a missing or duplicate record.
"""

import base64
import hashlib
import uuid
import zlib
from collections import namedtuple
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from insightmill.llm.batches import rows_to_batches, batches_to_rows, sanitize_text
from insightmill.llm.storage import unique_attempt_filename, create_file, open_file
from insightmill.operators.joins import join_dimension
from insightmill.session import get_shuffle_partitions
from insightmill.sources import files, materialize

RESPONSE = "response"
REVISIT = "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BYTES_PER_READ = 1 << 20
_CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_Record = namedtuple("_Record", _RECORD_SCHEMA.names)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1_000_000_000,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the captures.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest id
    is written as the response. Null ids sort lowest, and exact duplicates of the chosen row are
    also responses. Null `html` is an empty payload. `folder` must not already contain an archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.struct(F.col("page_id").cast("long"), target_uri("url").alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = join_dimension(
        hashed_pages, materialize(duplicates, "payloads"), ["content"], ["page"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files, folder=folder, date=date, max_file_bytes=max_file_bytes
    )
    refers_to = F.when(F.col("original") != F.col("page"), F.col("original"))
    records = joined.select("page", refers_to.alias("original"), "payload")
    captures = records.select("page.*", "original.*", "payload").toDF(
        "page_id", "url", "original_id", "original_url", "payload"
    )
    captures = captures.mapInArrow(write, from_arrow_schema(_CAPTURE_SCHEMA))
    captures.write.parquet(f"{folder}/captures")
    return spark.read.schema(captures.schema).parquet(f"{folder}/captures")


def scan_captures(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Return the response and revisit captures in externally written WARC files, for indexing.

    `pattern` is relative to `folder`. Each file is streamed by one task, and must have one gzip
    member per record. A truncated or corrupt file fails the job.
    """
    folder = files.qualify_path(spark, folder)
    paths = spark.read.format("binaryFile").load(f"{folder}/{pattern}").select("path")
    return paths.mapInArrow(
        partial(_scan_files, folder=folder), from_arrow_schema(_CAPTURE_SCHEMA)
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch the record at each `filename`, `offset` and `length`, coalescing adjacent reads.

    Returns `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest` (Base32 SHA-1) and
    `payload`. A revisit has no payload but references its response in `refers_to` and
    `refers_to_url`. A corrupt record or a digest mismatch fails the job.
    """
    spark = captures.sparkSession
    offset_bucket = F.expr(f"offset DIV {_BYTES_PER_READ}")
    read = partial(_read_files, folder=files.qualify_path(spark, folder))
    return (
        captures.select("filename", "offset", "length")
        .repartition(get_shuffle_partitions(spark), "filename", offset_bucket)
        .sortWithinPartitions("filename", "offset")
        .mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
    )


def target_uri(url: Column | str) -> Column:
    """Sanitize a URL for use in a header.

    Removes control characters and escapes spaces. A null or empty result becomes `about:blank`.
    """
    escaped = F.regexp_replace(
        F.regexp_replace(sanitize_text(url), r"\p{Cntrl}", ""), " ", "%20"
    )
    return F.coalesce(F.nullif(escaped, F.lit("")), F.lit("about:blank"))


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    def write_records() -> Iterator[tuple]:
        members = (_build_gzip_member(date, *page) for page in batches_to_rows(batches))
        pending = next(members, None)
        while pending:
            filename = f"warc/{unique_attempt_filename()}.warc.gz"
            offset = 0
            with create_file(f"{folder}/{filename}") as file:
                while pending and offset < max_file_bytes:
                    metadata, member = pending
                    yield *metadata, filename, offset, len(member)
                    offset += file.write(member)
                    pending = next(members, None)

    return rows_to_batches(write_records(), _CAPTURE_SCHEMA)


def _build_gzip_member(
    date: str,
    page_id: int | None,
    url: str,
    original_id: int | None,
    original_url: str | None,
    payload: bytes,
) -> tuple[tuple, bytes]:
    """Return a page's capture metadata and its gzip-compressed WARC record."""
    digest = _digest(payload)
    record_type = REVISIT if original_url else RESPONSE
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original_url else payload
    )
    warc_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_url:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original_id, original_url, digest),
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_id,
        }
    record = _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE
    return (url, date, record_type, digest), zlib.compress(
        record, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _scan_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def iter_captures() -> Iterator[tuple]:
        for (path,) in batches_to_rows(batches):
            with open_file(path) as file:
                for offset, length, record in _iter_gzip_members(file):
                    warc_headers, _ = _parse_headers(record)
                    if (record_type := warc_headers["warc-type"]) in (
                        RESPONSE,
                        REVISIT,
                    ):
                        page = _parse_record(record)
                        metadata = (
                            page.url,
                            warc_headers["warc-date"],
                            record_type,
                            page.payload_digest,
                        )
                        yield *metadata, path.removeprefix(f"{folder}/"), offset, length

    return rows_to_batches(iter_captures(), _CAPTURE_SCHEMA)


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_BYTES_PER_READ):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := file.read(_BYTES_PER_READ)):
                raise EOFError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        end = file.tell() - len(buffer)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for filename, locations in groupby(
        batches_to_rows(batches), key=lambda location: location[0]
    ):
        with open_file(f"{folder}/{filename}") as file:
            for ranges in _group_adjacent_ranges(
                (offset, offset + length) for _, offset, length in locations
            ):
                base_offset = ranges[0][0]
                data = file.read_at(ranges[-1][1] - base_offset, base_offset)
                members = (
                    data[start - base_offset : end - base_offset]
                    for start, end in ranges
                )
                records = (
                    _parse_record(zlib.decompress(member, _GZIP_WBITS))
                    for member in members
                )
                yield from rows_to_batches(records, _RECORD_SCHEMA)


def _group_adjacent_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Split sorted byte ranges into contiguous groups of bounded size."""
    group = []
    for start, end in ranges:
        if group and (start != group[-1][1] or end - group[0][0] > _BYTES_PER_READ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _parse_record(record: bytes) -> _Record:
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["content-length"])])
    algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(":")
    if warc_headers["warc-type"] == REVISIT:
        payload = None
        size = _parse_int(http_headers.get("content-length"))
    else:
        expected = digest
        digest = _digest(payload)
        size = len(payload)
        if algorithm == "sha1" and len(expected) == len(digest) and expected != digest:
            raise ValueError(
                f"the payload of {warc_headers['warc-record-id']} does not match its digest"
            )
    return _Record(
        _parse_int(warc_headers.get("warc-page-id")),
        warc_headers["warc-target-uri"],
        warc_headers["warc-type"],
        _parse_int(warc_headers.get("warc-refers-to-page-id")),
        warc_headers.get("warc-refers-to-target-uri"),
        size,
        digest,
        payload,
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the body. The start line is skipped."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(date: str, page_id: int | None, url: str, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"
