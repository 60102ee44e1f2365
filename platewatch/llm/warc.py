"""Write pages to WARC 1.1 files with one gzip member per record, and read them back.

Output is deterministic: the same pages and settings produce byte-identical files regardless of input partitioning,
because record ids, dates, lengths and digests depend only on those inputs. See `shards` for range partitioning and
the commit protocol.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from platewatch.llm import shards
from platewatch.llm.batches import SLICE_SIZE, Columns
from platewatch.operators.skew import join_measured
from platewatch.session import materialize

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_DECOMPRESS_CHUNK_BYTES = 2**13


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing a WARC archive.

    The writer rolls to a new file before a record would push the compressed size past `file_bytes`. Each shard holds
    about `shard_bytes` of payload, or less if needed to reach `min_shards`. Payloads of at least `revisit_bytes` are
    deduplicated.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 100 * 10**6
    shard_bytes: int = 2 * 10**9
    min_shards: int = 32
    revisit_bytes: int = 1000
    compression_level: int = 6


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) if url else NO_URL


def _record_id(
    page_id: int | None, url: str | None, digest: str, occurrence: int = 0
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {digest} {occurrence}').urn}>"


def _build_gzip_member(
    headers: Mapping[str, object], block: bytes, settings: ArchiveSettings
) -> bytes:
    """Serialize one WARC record as a gzip member, omitting headers whose value is None."""
    digest = _format_digest(hashlib.sha1(block).digest())
    headers = {
        **headers,
        "WARC-Date": settings.date,
        "WARC-Block-Digest": digest,
        "Content-Length": len(block),
    }
    head = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, settings.compression_level, _GZIP_WBITS)


def _build_warcinfo_member(first_record: bytes, settings: ArchiveSettings) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(
            None, None, hashlib.sha1(first_record).hexdigest()
        ),
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: platewatch\r\nformat: WARC File Format 1.1\r\n", settings
    )


def _build_page_member(page: dict, occurrence: int, settings: ArchiveSettings) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["sha1"], occurrence
        ),
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], page["sha1"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": settings.date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}"
    return _build_gzip_member(
        headers, http_head.encode() + _BLANK_LINE + (page["payload"] or b""), settings
    )


def _find_revisits(digests_df: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Map each duplicate page to the id and URL of the canonical page: the highest id with the same payload."""
    eligible_df = digests_df.filter(
        (col("n_bytes") >= settings.revisit_bytes) & col("page_id").isNotNull()
    )
    canonical_page = F.max(
        struct(col("page_id").alias("refers_to"), col("url").alias("refers_to_url"))
    )
    canonical_df = eligible_df.groupBy("sha256").agg(
        canonical_page.alias("stored"), F.min("page_id").alias("first")
    )
    duplicate_hashes_df = canonical_df.filter(
        col("first") < col("stored.refers_to")
    ).select("sha256", "stored.*")
    duplicates_df = join_measured(
        eligible_df.select("page_id", "sha256"),
        duplicate_hashes_df,
        ["sha256"],
        "inner",
    )
    return duplicates_df.filter(col("page_id") < col("refers_to")).distinct()


def write_warc(
    pages_df: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row, sorted by `page_id`, and return the manifest.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the highest id is written as a `response`
    and the others as `revisit` records that refer to it. Other columns are ignored. Null HTML becomes an empty
    payload. A null or empty URL is written as `about:blank`, and spaces and control characters in URLs are
    percent-encoded. Rows with a null id sort first and are always responses. Duplicate rows each get a record with
    a unique record id. Fails if `output_dir` already has a manifest; a directory left by an interrupted run can be
    reused.
    """
    shards.require_uncommitted(pages_df.sparkSession, output_dir)
    payload = coalesce(col("html"), lit("")).cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        octet_length(payload).cast("bigint").alias("n_bytes"),
        unhex(sha2(payload, 256)).alias("sha256"),
    )
    digests_df = materialize(payloads_df.drop("payload"))
    records_df = join_measured(
        payloads_df, _find_revisits(digests_df, settings), ["page_id", "sha256"]
    ).withColumns(
        {
            "sha1": sha1("payload"),
            "payload": when(col("refers_to").isNull(), col("payload")),
            "shard": shards.range_shard_id(
                digests_df,
                "page_id",
                "n_bytes",
                settings.shard_bytes,
                settings.min_shards,
            ),
        }
    )

    def write_records(
        writer: shards.ShardWriter, batches: Iterator[pa.RecordBatch]
    ) -> None:
        previous_key, occurrence = None, 0
        for page in (page for batch in batches for page in batch.to_pylist()):
            key = page["page_id"], page["sha256"], _target_uri(page["url"])
            previous_key, occurrence = key, occurrence + 1 if key == previous_key else 0
            member = _build_page_member(page, occurrence, settings)
            if writer.file_bytes + len(member) > settings.file_bytes:
                writer.roll()
            if not writer.file_bytes:
                writer.write(_build_warcinfo_member(member, settings))
            writer.write(member, records=1)

    return shards.write_shards(
        records_df, ["page_id", "sha256", "url"], output_dir, ".warc.gz", write_records
    )


def _decompress_members(content: bytes) -> Iterator[bytes]:
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := content[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
                raise ValueError("the archive ends inside a record")
            parts.append(decompressor.decompress(chunk))
            offset += len(chunk) - len(decompressor.unused_data)
        yield b"".join(parts)


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lowercase name, and its body. The start line is skipped."""
    head, _, body = message.partition(_BLANK_LINE)
    headers = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in headers}, body


def _parse_record(record: bytes) -> tuple | None:
    headers, body = _split_headers_and_body(record)
    block = body[: int(headers["content-length"])]
    warc_type = headers["warc-type"]
    if _format_digest(hashlib.sha1(block).digest()) != headers["warc-block-digest"]:
        raise ValueError(
            f"record {headers['warc-record-id']} does not have its block digest"
        )
    if warc_type == "warcinfo":
        return None
    http_headers, payload = _split_headers_and_body(block)
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    if warc_type == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"record {headers['warc-record-id']} does not have its payload digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = headers["warc-target-uri"]
    size = int(http_headers["content-length"])
    stored_payload = payload if warc_type == "response" else None
    return (
        page_id,
        url,
        warc_type,
        headers["warc-record-id"],
        refers_to,
        size,
        digest.hex(),
        stored_payload,
    )


def _parse_file(content: bytes) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for record in _decompress_members(content):
        if row := _parse_record(record):
            rows.append(row)
            buffered_bytes += len(record)
        if buffered_bytes >= SLICE_SIZE:
            yield list(zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the page records of a committed archive as `RECORD_SCHEMA`, verifying all digests.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload. A revisit record has a null
    `payload`, and its `refers_to` is the id of the page that stores the payload.
    """
    return shards.read_shards(spark, input_dir, _parse_file, RECORD_SCHEMA)
