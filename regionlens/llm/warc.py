"""Writes web pages as WARC archives and reads them back, recovering from corrupt data."""

from __future__ import annotations

import hashlib
import io
import logging
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.llm.blocks import BLOCK_BYTES, Columns, map_blocks, get_payloads
from regionlens.llm.columns import named, encode_utf8
from regionlens.llm.warc_format import (
    BLANK_LINE,
    MAX_RECORD_BYTES,
    CorruptRange,
    Record,
    digest_to_hex,
    format_record,
    compress_gzip_member,
    format_sha1_digest,
    parse_headers,
    recover_records,
)
from regionlens.operators.joins import LookupTable
from regionlens.runtime.files import SharedPath
from regionlens.runtime.scratch import checkpoint_with_metrics

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
MIN_REVISIT_BYTES = 1000
TASK_BYTES = 128 * 2**20
ROW_BYTES = 1024

# Extension headers for the key of a page, and of the page that a revisit record refers to.
PAGE_KEY_HEADER = "Page-Key"
REFERS_TO_KEY_HEADER = "Refers-To-Page-Key"

ARCHIVE_SCHEMA = (
    "file string, offset long, length long, damage string, record_type string, url string, "
    "headers map<string, string>, payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 1,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write a record per row to the new directory ``path``, in one ``.warc.gz`` file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the largest
    key become response records, and the rest become revisit records that refer to them and store no
    payload. Null keys sort first. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and whitespace in URLs and keys is escaped.

    Only digests are shuffled, as long as the duplicated ones can be broadcast. Spark commits the
    files, so task retries do not produce duplicate records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = pages_df.select(
        named(key).alias("key"),
        F.coalesce(named(url), F.lit("about:blank")).alias("url"),
        encode_utf8(html).alias("payload"),
    )
    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    is_large = F.length("payload") >= min_revisit_bytes
    records_df = records_df.withColumn(
        "content", F.when(is_large, F.sha2("payload", 256))
    )
    originals_df = (
        records_df.filter(is_large)
        .groupBy("content")
        .agg(
            F.max(F.struct("key", "url")).alias("original"), F.count("*").alias("pages")
        )
        .filter("pages > 1")
        .drop("pages")
    )
    originals_df, metrics = checkpoint_with_metrics(
        originals_df,
        rows=F.count("*"),
        url_bytes=F.zeroifnull(F.avg(F.octet_length("original.url"))),
    )
    lookup = LookupTable(
        originals_df,
        ["content"],
        metrics["rows"],
        160 + math.ceil(metrics["url_bytes"]),
    )
    revisit_target = F.when(
        ~F.col("key").eqNullSafe(F.col("original.key")), F.col("original")
    )
    records_df = lookup.attach(records_df, "left").select(
        "key", "url", revisit_target.alias("original"), "payload"
    )

    def compress_records(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            records = (_format_page_record(date, **page) for page in block.to_pylist())
            yield {
                "line": [
                    _strip_trailing_zero(compress_gzip_member(data, compression_level))
                    for data in records
                ]
            }

    lines_df = map_blocks(records_df, compress_records, "line binary").select(
        F.col("line").cast("string")
    )
    lines_df.write.text(path, compression="none", lineSep="\0")
    SharedPath(pages_df.sparkSession, path).change_suffixes(
        "part-*", ".txt", ".warc.gz"
    )


def read_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the WARC files under ``path``, returning a row per valid record or corrupt byte range.

    Corrupt ranges are logged and quarantined: their rows have only the file, offset, length and,
    in ``damage``, the check that failed. Names in ``headers`` are lowercase. The payload of an HTTP
    message is its body as stored. A revisit record has no payload, and reports the size and hex
    SHA-1 that it declares for the original.

    Each task streams whole files, about ``TASK_BYTES`` in total, parsing one record at a time.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.load(path).select(
        F.input_file_name().cast("binary").alias("uri"), "length"
    )
    num_files, total_bytes = files_df.agg(
        F.count("*"), F.zeroifnull(F.sum("length"))
    ).first()
    num_partitions = min(
        num_files,
        max(spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)),
    )

    def read_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            for uri in get_payloads(block):
                yield from _read_file(uri.decode(), with_payloads, max_record_bytes)

    return map_blocks(
        files_df.select("uri").repartition(max(num_partitions, 1)),
        read_partition,
        ARCHIVE_SCHEMA,
    )


def _format_page_record(
    date: str, key: Any, url: str, original: dict | None, payload: bytes
) -> bytes:
    digest = format_sha1_digest(hashlib.sha1(payload).digest())
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, key, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_KEY_HEADER: _escape_header_value(key),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_KEY_HEADER: _escape_header_value(original["key"]),
        }
    return format_record(
        headers, HTTP_HEAD % len(payload) + (b"" if original else payload)
    )


def _record_id(date: str, digest: str, key: Any, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {key} {date} {digest}').urn}>"


def _escape_header_value(value: Any) -> str | None:
    if value is None:
        return None
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the gzip member's trailing zero byte, which Spark's text writer adds back.

    That byte is the most significant byte of the uncompressed size. It is nonzero for content of
    16 MiB or more, so an empty member is appended first in that case.
    """
    return (member + compress_gzip_member(b"", 1) if member[-1] else member)[:-1]


def _read_file(
    uri: str, with_payloads: bool, max_record_bytes: int
) -> Iterator[Columns]:
    def to_columns(rows: list[dict]) -> Columns:
        return {name: [row.get(name) for row in rows] for name in set().union(*rows)}

    ascii_uri = quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@=")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(ascii_uri)
    file_name, rows, buffered_bytes = unquote(uri), [], 0
    with filesystem.open_input_file(path) as raw:
        for entry in recover_records(
            io.BufferedReader(raw, BLOCK_BYTES), max_record_bytes
        ):
            row = {"file": file_name, "offset": entry.offset, "length": entry.length}
            if isinstance(entry, CorruptRange):
                logging.getLogger(__name__).warning(
                    "quarantined %s in %s", entry, file_name
                )
                row["damage"] = entry.reason
            else:
                row |= _record_to_row(entry, with_payloads)
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes
                + ROW_BYTES
                + len(row.get("payload") or b"")
            ) > BLOCK_BYTES:
                yield to_columns(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield to_columns(rows)


def _record_to_row(record: Record, with_payload: bool) -> dict[str, Any]:
    headers = record.headers
    http_head = b""
    payload = record.block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = record.block.partition(BLANK_LINE)
    if headers["warc-type"] == "revisit":
        length = parse_headers(http_head).get("content-length", "")
        digest_header = headers.get("warc-payload-digest", "")
        payload = None
        size = int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None
        digest = (
            digest_to_hex(digest_header)
            if digest_header.lower().startswith("sha1:")
            else None
        )
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }
