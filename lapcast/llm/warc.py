"""Read and write WARC 1.1 archives with a capture index and revisit records for duplicate payloads.

An archive folder contains ``*.warc.gz`` files and an ``index`` (see ``capture_index``). Each record
is a separate gzip member, so it can be fetched with a single range read.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha1, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapcast.llm import batches, capture_index
from lapcast.llm.staging import Workspace, join_salted, get_shuffle_partitions
from lapcast.llm.task_files import TaskFileWriter, resolve_empty_folder, open_file
from lapcast.sources.files import qualify_path

_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_url string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI in addition to letters, digits and "-._~".
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 1 << 21


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 28,
    lines_per_block: int = 1000,
) -> None:
    """Write and index one WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits of it. Smaller payloads are always stored.
    Records are timestamped with ``captured_at`` (default: now). The folder must be new or empty.

    Null HTML becomes an empty payload. A null or empty URL is written as ``about:blank``, and
    invalid URI characters are percent-encoded. Null ids sort lowest, and rows tied for the largest
    id are all responses. Duplicate rows are all written and share a record id. Other columns are
    ignored. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    uri = resolve_empty_folder(spark, folder)
    utc_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = utc_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = batches.rebatch_by_bytes(batch_iter, "payload", _BATCH_BYTES)
        page_iter = (page for batch in rebatched for page in batch.to_pylist())
        for file_index, first_page in zip(count(), page_iter):
            writer, urls, offsets = TaskFileWriter(uri), [], []
            for page in chain([first_page], page_iter):
                urls.append(page["url"])
                offsets.append(
                    writer.append(gzip.compress(_format_record(page, date), 4, mtime=0))
                )
                if writer.size >= file_bytes:
                    break
            captures = {
                "url": pa.array(urls, pa.string()),
                "filename": pa.repeat(writer.publish(file_index, "warc.gz"), len(urls)),
                "offset": offsets,
                "length": [
                    end - start
                    for start, end in zip(offsets, [*offsets[1:], writer.size])
                ],
            }
            yield pa.record_batch(captures)

    workspace = Workspace(spark)
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    ).withColumn("identity", struct("page_id", "digest"))
    revisits = _find_revisits(workspace, df, min_revisit_bytes)
    df = df.join(revisits, "identity", "left").drop("identity")
    captures = df.mapInArrow(write, capture_index.CAPTURE_SCHEMA)
    captures = captures.withColumn("key", capture_index.url_key(col("url")))
    captures, timestamp = workspace.keep("captures", captures), utc_time.strftime(
        "%Y%m%d%H%M%S"
    )
    capture_index.write_index(captures, f"{folder}/index", timestamp, lines_per_block)
    workspace.drop("digests", "revisits", "captures")


def read_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Read the records for all captures of each ``url``. See ``read_captures``."""
    return read_captures(capture_index.find_urls(urls, f"{folder}/index"), folder)


def read_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Read the records for all captures in each ``domain``. See ``read_captures``."""
    return read_captures(capture_index.find_domains(domains, f"{folder}/index"), folder)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch each capture's record with a single range read.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) come from the record headers and describe
    the full payload. A revisit has a null ``payload`` and identifies the original page through
    ``refers_to`` and ``refers_to_url``.
    """
    uri = qualify_path(captures.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        capture_iter = (
            capture for batch in batch_iter for capture in batch.to_pylist()
        )
        records, buffered_bytes = [], 0
        for filename, file_captures in groupby(
            capture_iter, lambda capture: capture["filename"]
        ):
            with open_file(uri, filename) as source:
                for capture in file_captures:
                    record = gzip.decompress(
                        source.read_at(capture["length"], capture["offset"])
                    )
                    records.append(_parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Captures are far smaller than their records, so AQE would otherwise coalesce the partitions.
    n_partitions = get_shuffle_partitions(captures.sparkSession)
    return (
        captures.select("filename", "offset", "length")
        .repartition(n_partitions, "filename", expr(f"offset div {_BATCH_BYTES}"))
        .sortWithinPartitions("filename", "offset")
        .mapInArrow(read, _RECORD_SCHEMA)
    )


def _find_revisits(workspace: Workspace, df: DataFrame, min_bytes: int) -> DataFrame:
    """Find the ``original`` of each duplicate page without shuffling payloads."""
    digests = workspace.keep(
        "digests", df.where(length("payload") >= min_bytes).drop("payload")
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    duplicates = join_salted(digests, originals, "digest", "page_id")
    revisits = duplicates.where("NOT page_id <=> original.page_id").select(
        "identity", "original"
    )
    return workspace.keep("revisits", revisits.distinct())


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%s" % (
        len(payload),
        b"" if original else payload,
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    page_ids = {
        key: int(fields[key])
        for key in fields.keys() & {"Page-ID", "Refers-To-Page-ID"}
    }
    return {
        "page_id": page_ids.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].split(":")[1]
        ).hex(),
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(page: dict, digest: str) -> str:
    name = repr((page["page_id"], page["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARS)
