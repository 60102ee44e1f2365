"""Tests that WARC archives are valid, deterministic, committed atomically and round-trip every page."""

import base64
import gzip
import re
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewatch.llm import queries, shards
from platewatch.llm.warc import ArchiveSettings, read_warc, write_warc
from platewatch.sources import files
from tests.llm.support import generate_text, read_sample_rows, add_conflicting_columns
from tests.support import make_df, get_sample_dir, collect_sorted_tuples

SMALL_FILE_SETTINGS = ArchiveSettings(file_bytes=3000, min_shards=4)
LARGE = generate_text(1, 300)
JUST_LARGE = "é" * 500
SMALL = "x" * 999

# Synthetic pages, including a URL that attempts header injection and a payload that looks like a WARC record.
PAGES = [
    (None, "http://a.example/no-id", LARGE),
    (-4, None, None),
    (0, "", ""),
    (1, "http://a.example/1", LARGE),
    (
        2,
        "http://a.example/2\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (3, "http://a.example/ü", LARGE),
    (3, "http://a.example/ü", LARGE),
    (4, "http://a.example/4", JUST_LARGE),
    (5, "http://a.example/5", JUST_LARGE),
    (6, "http://a.example/6", SMALL),
    (7, "http://a.example/7", SMALL),
    *(
        (page_id, f"http://b.example/{page_id}", generate_text(page_id, 200))
        for page_id in range(10, 40)
    ),
    (99, "http://a.example/99", LARGE),
]
REVISITS = {1: 99, 3: 99, 4: 5}


@pytest.fixture(scope="module")
def pages(spark):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", PAGES),
        "payload",
        "shard",
        "sha256",
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive")
    write_warc(pages.repartition(3), str(archive_dir), SMALL_FILE_SETTINGS)
    return archive_dir


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trips_all_rows_and_deduplicates_large_payloads_to_max_page_id(
    spark, archive
):
    records = sorted(
        read_warc(spark, str(archive)).collect(),
        key=lambda row: (row.page_id is not None, row.page_id),
    )
    assert len({record.record_id for record in records}) == len(PAGES)
    for record, (page_id, _, html) in zip(records, PAGES, strict=True):
        payload = (html or "").encode()
        is_revisit = page_id in REVISITS
        assert (record.page_id, record.refers_to) == (page_id, REVISITS.get(page_id))
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            sha1(payload).hexdigest(),
        )
        assert (record.record_type, record.payload) == (
            ("revisit", None) if is_revisit else ("response", payload)
        )
    assert [record.url for record in records[1:3]] == ["about:blank"] * 2
    assert records[4].url == "http://a.example/2%0D%0AWARC-Type:%20revisit"


def test_files_are_sorted_rolled_by_size_and_valid_warc(archive):
    records = []
    for content in read_archive_files(archive).values():
        assert len(content) <= SMALL_FILE_SETTINGS.file_bytes
        remaining = gzip.decompress(content)
        first_record_index = len(records)
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            content_length = int(fields["Content-Length"])
            assert (header[:10], remaining[content_length : content_length + 4]) == (
                b"WARC/1.1\r\n",
                b"\r\n\r\n",
            )
            assert (
                fields["WARC-Block-Digest"]
                == "sha1:"
                + base64.b32encode(sha1(remaining[:content_length]).digest()).decode()
            )
            records.append(fields)
            remaining = remaining[content_length + 4 :]
        assert records[first_record_index]["WARC-Type"] == "warcinfo"
    assert len(read_archive_files(archive)) > SMALL_FILE_SETTINGS.min_shards
    assert [int(fields["Page-ID"]) for fields in records if "Page-ID" in fields] == [
        page[0] for page in PAGES[1:]
    ]
    responses = {
        fields["WARC-Record-ID"]: fields
        for fields in records
        if fields["WARC-Type"] == "response"
    }
    revisits = [fields for fields in records if fields["WARC-Type"] == "revisit"]
    assert [responses[fields["WARC-Refers-To"]]["Page-ID"] for fields in revisits] == [
        "99",
        "99",
        "99",
        "5",
    ]


def test_interrupted_write_is_not_committed_and_retry_is_byte_identical(
    spark, pages, archive, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename_new", raise_interrupted)
        write_warc(pages.coalesce(1), str(tmp_path), SMALL_FILE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    manifest_df = write_warc(pages.coalesce(1), str(tmp_path), SMALL_FILE_SETTINGS)
    assert read_archive_files(tmp_path) == read_archive_files(archive)
    assert collect_sorted_tuples(manifest_df, "name", "n_bytes") == [
        (name, len(data)) for name, data in read_archive_files(archive).items()
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))

    # Deliberately corrupt one file so that digest verification fails.
    next(tmp_path.glob("*.warc.gz")).write_bytes(b"")
    with pytest.raises(PythonException, match="digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_range_shards_are_ordered_and_balanced(spark):
    sizes_df = spark.range(20_000).select(
        (col("id") * col("id")).alias("key"), (col("id") % 97).alias("size")
    )
    shard_id = shards.range_shard_id(
        sizes_df, "key", "size", shard_bytes=100_000, min_shards=1
    )
    shard_stats = collect_sorted_tuples(
        sizes_df.groupBy(shard_id).agg(F.min("key"), F.max("key"), F.sum("size"))
    )
    assert [row[0] for row in shard_stats] == list(range(10))
    assert all(
        previous[2] < current[1]
        for previous, current in zip(shard_stats, shard_stats[1:])
    )
    assert max(row[3] for row in shard_stats) < 160_000


def test_archived_pages_query_returns_all_sample_pages(spark):
    payloads = sorted(
        (row["page_id"], row["html"].encode())
        for row in read_sample_rows("pages", "sf0.001")
    )
    expected = [
        (page_id, len(html), sha1(html).hexdigest(), "response", None)
        for page_id, html in payloads
    ]
    assert (
        collect_sorted_tuples(queries.archived_pages(spark, get_sample_dir("sf0.001")))
        == expected
    )
