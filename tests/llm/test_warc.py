"""Test that WARC archives round-trip through their index. All pages and URLs are synthetic."""

import gzip
import re
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lapcast.llm import queries, warc
from lapcast.llm.capture_index import ShardReader, url_key
from lapcast.llm.corpus import SCHEMAS
from tests.llm.support import (
    generate_text,
    table,
    collect_tuples,
    with_colliding_columns,
)

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://example.org/a", LARGE),
    (3, "https://www.example.org/A#top", LARGE),
    (3, "https://www.example.org/A#top", LARGE),
    (None, "http://blog.example.org/", LARGE),
    (4, "http://example.net/", SMALL),
    (5, "http://example-shop.org/", SMALL),
    (6, None, None),
    (7, "", ""),
    (8, "http://example.net/ü b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.0\r\n\x00"),
    (9, "http://example.net/" + "long" * 900, generate_text(1, 500_000)),
    *[(n, "http://hot.example.com/", f"<p>{n}</p>") for n in range(100, 160)],
    *[(n, f"http://example.com/{n}", f"<p>{n}</p>") for n in range(200, 260)],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = table(spark, PAGES, SCHEMAS["pages"])
    captured_at = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
    # Disable partition coalescing so that even this small input produces multiple index shards.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        size_options = {"file_bytes": 5000, "lines_per_block": 7}
        warc.write_archive(
            with_colliding_columns(pages_df),
            str(archive_dir),
            captured_at,
            **size_options,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return archive_dir


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example.org:443/A?b=1#c": "org,example,blog)/a?b=1",
        "http://example.org:8080": "org,example:8080)/",
        "example.org.?q=a b": "org,example)/?q=a%20b",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", url_key(col("url")))))
        == expected_keys
    )


def test_read_urls_returns_each_page_once(spark, archive):
    records_df = warc.read_urls(table(spark, PAGES, SCHEMAS["pages"]), str(archive))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", None, 3)
            if page_id in (1, None)
            else ("response", payload, None)
        )
        expected.append((page_id, len(payload), *record_fields))
    actual_df = records_df.select(
        "page_id", "payload_bytes", "record_type", "payload", "refers_to"
    )
    assert Counter(collect_tuples(actual_df)) == Counter(expected)


def test_archive_files_are_concatenated_warc_records(archive):
    headers, files = [], list(archive.glob("*.warc.gz"))
    for remaining in (gzip.decompress(file.read_bytes()) for file in files):
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(
                re.findall(r"\r\n(\S+): ([^\r]*)", raw_header.decode("ascii"))
            )
            assert raw_header.startswith(b"WARC/1.1\r\n")
            assert fields["WARC-Date"] == "2025-03-01T12:00:00Z"
            remaining = remaining[int(fields["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            headers, remaining = [*headers, fields], remaining[4:]
    digests = {
        header["WARC-Record-ID"]: header["WARC-Payload-Digest"] for header in headers
    }
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert (len(headers), len(revisits)) == (len(PAGES), 2) and len(files) > 5
    assert all(
        digests[header["WARC-Refers-To"]] == header["WARC-Payload-Digest"]
        for header in revisits
    )


def test_lookups_by_url_and_by_domain(spark, archive):
    def count_page_ids(read_fn, column: str, *lookup_values: str) -> Counter:
        lookup_df = table(
            spark, [(value,) for value in lookup_values], f"{column} string"
        )
        return Counter(
            row.page_id for row in read_fn(lookup_df, str(archive)).collect()
        )

    assert len(list(archive.glob("index/*.idx"))) > 2
    urls = (
        "HOT.example.com",
        "http://example.com/207",
        "http://example.com/20",
        "zzz",
        "a",
    )
    assert count_page_ids(warc.read_urls, "url", *urls) == Counter(
        [*range(100, 160), 207]
    )
    assert count_page_ids(warc.read_domains, "domain", "example.org") == Counter(
        [1, 3, 3, None]
    )


def test_lookup_skips_blocks_outside_key_range():
    content, block_index, read_offsets = b"", b"", []
    for first_key in range(100, 200, 10):
        block = gzip.compress(
            b"".join(b"k%d 0 {}\n" % key for key in range(first_key, first_key + 10))
        )
        block_index += b"k%d %d %d\n" % (first_key, len(content), len(block))
        content += block

    class RecordingReader:
        def read_at(self, size, offset):
            read_offsets.append(offset)
            return pa.BufferReader(content).read_at(size, offset)

    assert list(
        ShardReader(RecordingReader(), block_index).lines_between(b"k155", b"k155 ")
    ) == [b"k155 0 {}"]
    assert len(read_offsets) == 1


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    pages_df = table(spark, PAGES[:1], SCHEMAS["pages"])
    warc.write_archive(pages_df.limit(0), str(tmp_path))
    assert warc.read_urls(pages_df, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))


def test_archived_pages_match_reference_sql(spark, season_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{season_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert Counter(
        collect_tuples(queries.archived_pages(spark, season_dir))
    ) == Counter(expected)
