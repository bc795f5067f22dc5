"""A two-level index from URLs to web archive records.

Captures are CDXJ lines, sorted by a URL key with the host reversed and gzipped in blocks. Each
``*.cdxj.gz`` shard has a sparse ``*.idx`` directory with the first key and the byte range of each
block, and the Parquet table ``shards`` has each shard's first and last key. A lookup is a binary
search on each of these levels, and reads only the blocks that may contain its keys.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    trim,
    when,
)

from lapcast.llm.task_files import TaskFileWriter, resolve_empty_folder, open_file
from lapcast.sources.files import qualify_path

CAPTURE_SCHEMA = "url string, filename string, offset bigint, length bigint"

_SHARD_SCHEMA = "blocks string, directory string, first_key binary, last_key binary"
# Captures the host, port and path. The scheme, user info, "www." and fragment are discarded.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(:\d*)?([/?][^#]*)?"
    r"(?:#.*)?$"
)
_MAX_KEY_CHARS = 500
_LINES_PER_BATCH = 10_000


def url_key(url: Column) -> Column:
    """Build the SURT-style index key for a URL, such as ``org,example,blog)/a?x=1``.

    The key ignores case, scheme, user info, ``www.``, default ports and the fragment. Long keys are
    truncated and suffixed with their MD5. A null URL is treated as an empty string.
    """
    normalized = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        regexp_replace(path, "^/?", ")/"),
    )
    truncated = concat(substring(key, 1, _MAX_KEY_CHARS), md5(key))
    return when(F.length(key) > _MAX_KEY_CHARS, truncated).otherwise(key)


def write_index(
    captures: DataFrame, index_dir: str, timestamp: str, lines_per_block: int
) -> None:
    """Write an index of captures that have a ``key`` and the ``CAPTURE_SCHEMA`` columns.

    The input must be safe to read twice. Shards are evenly range-partitioned on the full line, so a
    large host or a frequently captured URL spans several shards.
    """
    uri = resolve_empty_folder(captures.sparkSession, index_dir)

    def write_shard(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in record_batches for line in batch["line"].to_pylist())
        block_writer, entries, last_key = None, [], b""
        while block := list(islice(lines, lines_per_block)):
            block_writer = block_writer or TaskFileWriter(uri)
            compressed = gzip.compress(b"\n".join(block) + b"\n", 6, mtime=0)
            entries.append(
                b"%s %d %d\n"
                % (
                    _parse_key(block[0]),
                    block_writer.append(compressed),
                    len(compressed),
                )
            )
            last_key = _parse_key(block[-1])
        if block_writer:
            directory_writer = TaskFileWriter(uri)
            directory_writer.append(b"".join(entries))
            shard = {
                "blocks": [block_writer.publish(0, "cdxj.gz")],
                "directory": [directory_writer.publish(0, "idx")],
                "first_key": [_parse_key(entries[0])],
                "last_key": [last_key],
            }
            yield pa.record_batch(shard)

    fields = to_json(struct("url", "filename", "offset", "length"))
    line = concat_ws(" ", "key", lit(timestamp), fields).cast("binary").alias("line")
    sorted_lines = (
        captures.select(line).repartitionByRange("line").sortWithinPartitions("line")
    )
    sorted_lines.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        f"{index_dir}/shards"
    )


def find_urls(urls: DataFrame, index_dir: str) -> DataFrame:
    """Look up captures whose key matches that of any input ``url``, returning each capture once."""
    key = url_key(col("url"))
    return _scan_key_ranges(
        urls.select(key.alias("low"), concat(key, lit(" ")).alias("high")), index_dir
    )


def find_domains(domains: DataFrame, index_dir: str) -> DataFrame:
    """Look up captures for each distinct input ``domain``, including its subdomains."""
    host = substring_index(url_key(col("domain")), ")", 1)
    # A host's keys continue with ")" and its subdomains' with ",". Both sort just before "-".
    bounds = [concat(host, lit(")")).alias("low"), concat(host, lit("-")).alias("high")]
    return _scan_key_ranges(domains.select(bounds), index_dir)


class ShardReader:
    """Reader for one index shard. Caches the block directory and the most recently read block."""

    def __init__(self, blocks: pa.NativeFile, directory: bytes):
        self._blocks = blocks
        self._entries = [entry.split(b" ") for entry in directory.splitlines()]
        self._first_keys = [key for key, _, _ in self._entries]
        self._number, self._lines = None, []

    def lines_between(self, low: bytes, high: bytes) -> Iterator[bytes]:
        """Yield the lines whose key is in ``[low, high)``."""
        first_block = max(bisect_left(self._first_keys, low) - 1, 0)
        for block_idx in range(first_block, bisect_left(self._first_keys, high)):
            if block_idx != self._number:
                _, offset, length = self._entries[block_idx]
                compressed = self._blocks.read_at(int(length), int(offset))
                self._number, self._lines = (
                    block_idx,
                    gzip.decompress(compressed).splitlines(),
                )
            start, stop = (
                bisect_left(self._lines, bound, key=_parse_key) for bound in (low, high)
            )
            yield from self._lines[start:stop]


def _scan_key_ranges(ranges: DataFrame, index_dir: str) -> DataFrame:
    spark = ranges.sparkSession
    uri = qualify_path(spark, index_dir)
    # Safe to collect: there is one shard per writer task, and key length is bounded.
    shard_metadata = sorted(
        map(
            tuple,
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{index_dir}/shards").collect(),
        )
    )
    shards = spark.sparkContext.broadcast(shard_metadata)

    def find_overlapping_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
        first_keys, last_keys = (
            [shard[column] for shard in shards.value] for column in (2, 3)
        )
        bounds = zip(lows.to_pylist(), highs.to_pylist())
        shard_ranges = [
            range(bisect_left(last_keys, low), bisect_right(first_keys, high))
            for low, high in bounds
        ]
        return pa.array(map(list, shard_ranges), pa.list_(pa.int32()))

    def scan_shards(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = (row for batch in record_batches for row in batch.to_pylist())
        for shard_idx, shard_lookups in groupby(lookups, lambda row: row["shard"]):
            blocks, directory = (
                open_file(uri, name) for name in shards.value[shard_idx][:2]
            )
            with blocks, directory:
                reader = ShardReader(blocks, directory.read())
                bounds = ((row["low"], row["high"]) for row in shard_lookups)
                matches = (
                    line
                    for low, high in bounds
                    for line in reader.lines_between(low, high)
                )
                while lines := list(islice(matches, _LINES_PER_BATCH)):
                    yield pa.record_batch(
                        {"fields": [line.split(b" ", 2)[2] for line in lines]}
                    )

    return (
        ranges.select(col("low").cast("binary"), col("high").cast("binary"))
        .distinct()
        .withColumn(
            "shards", arrow_udf(find_overlapping_shards, "array<int>")("low", "high")
        )
        .select("low", "high", explode_outer("shards").alias("shard"))
        .where(col("shard").isNotNull())
        .repartition("shard")
        .sortWithinPartitions("shard", "low")
        .mapInArrow(scan_shards, "fields binary")
        .select(
            from_json(col("fields").cast("string"), CAPTURE_SCHEMA).alias("capture")
        )
        .select("capture.*")
    )


def _parse_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]
