"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

The corpus is too large to index on one machine, so it is sharded by content without losing matches:

1. Split texts into segments so that identical windows fall in segments with the same key.
2. Count the keys. Drop segments whose key occurs only once, since they can't contain a duplicate.
3. Re-split hot keys with longer anchors. These have too many distinct segments, e.g. at the edges
   of a common passage. In the limit a key identifies a single window, so every group is bounded.
4. Index whole groups within each task, compute matching statistics, and record long matches as
   spans. Identical segments are aggregated into one row with a count.
5. Join the spans back to every occurrence of each segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
)

from lapcast.llm import anchors, batches
from lapcast.llm.corpus import row_key, text_or_empty
from lapcast.llm.run_length_index import RunLengthIndex
from lapcast.llm.staging import Workspace, join_broadcast_or_salted, join_salted

_ROW_KEY_FIELD = "row_key struct<doc_id: bigint, text_hash: bigint>"
_SEGMENT_SCHEMA = f"{_ROW_KEY_FIELD}, start long, size long, key long, weight long, digest binary, bytes binary"
_SPANS_FIELD = "spans array<struct<start: bigint, stop: bigint>>"
_FIRST_ANCHOR_BYTES = 64
_BATCH_BYTES = 1 << 21
_INDEX_BYTES = 1 << 18


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, group_bytes: int = 1 << 20
) -> DataFrame:
    """Add each text's duplicate byte ranges as ``spans`` and its remaining bytes as ``kept``.

    A byte is removed if it lies in a ``min_bytes`` substring that also occurs at another position
    in any text, including overlapping occurrences in the same text. No copy is retained. Spans are
    maximal half-open ranges [``start``, ``stop``) of UTF-8 bytes and may split a character.
    ``group_bytes`` bounds the data a single index must hold and does not affect the result.

    Null text is treated as empty. Each row is a separate text, with or without an id, so duplicate
    rows match each other. Existing output columns are replaced. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    workspace = Workspace(docs.sparkSession)
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("bytes"))
    segments, staged_tables = _find_candidate_segments(
        workspace, texts, min_bytes, group_bytes
    )
    segment_spans = workspace.keep("marks", _find_duplicate_spans(segments, min_bytes))
    occurrences = join_salted(
        segments.select("row_key", "start", "digest"),
        segment_spans,
        "digest",
        "row_key",
    )
    absolute_span = expr(
        "named_struct('start', start + span.start, 'stop', start + span.stop)"
    )
    spans_by_row = occurrences.withColumn("span", explode("spans")).groupBy("row_key")
    spans_by_row = workspace.keep(
        "spans", spans_by_row.agg(collect_set(absolute_span).alias("spans"))
    )
    workspace.drop("marks", *staged_tables)

    remove_spans_udf = arrow_udf(_remove_spans, f"{_SPANS_FIELD}, kept binary")
    return (
        docs.drop("spans", "kept")
        .select(struct("*").alias("doc"), row_key())
        .join(spans_by_row, "row_key", "left")
        .select(
            "doc",
            remove_spans_udf(expr("binary(coalesce(doc.text, ''))"), "spans").alias(
                "result"
            ),
        )
        .select("doc.*", "result.*")
    )


def _find_candidate_segments(
    workspace: Workspace, texts: DataFrame, window_bytes: int, group_bytes: int
) -> tuple[DataFrame, list[str]]:
    """Return candidate duplicate segments in size-bounded key groups, and staged table names."""
    n_anchors = max(window_bytes - _FIRST_ANCHOR_BYTES, window_bytes // 2) + 1
    pending = texts.join(
        _find_singleton_keys(texts, window_bytes, n_anchors), "row_key", "left"
    )
    pending = pending.selectExpr("*", "0L AS start", "0L AS key")
    bounded_segments, staged_tables = [], []
    while True:
        staged_tables += [f"pieces-{n_anchors}", f"crowded-{n_anchors}"]
        segments = workspace.keep(
            staged_tables[-2], _split_segments(pending, window_bytes, n_anchors)
        )
        group_sizes = (
            segments.select("key", "digest", "size")
            .distinct()
            .groupBy("key")
            .sum("size")
        )
        hot_keys = group_sizes.where(
            (col("sum(size)") > group_bytes) & lit(n_anchors > 1)
        )
        hot_keys = workspace.keep(staged_tables[-1], hot_keys.select("key"))
        if hot_keys.isEmpty():
            return (
                reduce(DataFrame.unionByName, bounded_segments, segments),
                staged_tables,
            )
        bounded_segments.append(
            join_broadcast_or_salted(segments, hot_keys, "key", "row_key", "left_anti")
        )
        pending = join_broadcast_or_salted(
            segments, hot_keys, "key", "row_key", "left_semi"
        )
        pending = pending.withColumn("lone_keys", lit(None).cast("array<bigint>"))
        n_anchors = max(n_anchors // 8, 1)


def _find_singleton_keys(
    texts: DataFrame, window_bytes: int, n_anchors: int
) -> DataFrame:
    """Find each text's keys that occur only once in the corpus, without shuffling the text."""

    def extract_keys(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_bytes(record_batches, "bytes", _BATCH_BYTES):
            data, offsets = batches.unpack(batch["bytes"])
            segments = anchors.split_segments(data, offsets, window_bytes, n_anchors)
            columns = {
                "row_key": batch["row_key"].take(segments.rows),
                "key": segments.keys.view(np.int64),
                "weight": segments.weights(data.tobytes(), window_bytes),
            }
            yield pa.record_batch(columns)

    row_key_aggs = [
        F.min(f"row_key.{name}").alias(name) for name in ("doc_id", "text_hash")
    ]
    return (
        texts.mapInArrow(extract_keys, f"{_ROW_KEY_FIELD}, key bigint, weight bigint")
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"), struct(row_key_aggs).alias("row_key"))
        .where("weight = 1")
        .repartition("row_key")
        .groupBy("row_key")
        .agg(collect_list("key").alias("lone_keys"))
    )


def _split_segments(df: DataFrame, window_bytes: int, n_anchors: int) -> DataFrame:
    """Split texts or longer segments into segments, dropping any whose key is in ``lone_keys``."""

    def split_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_bytes(
            record_batches, "bytes", max(_BATCH_BYTES * n_anchors // window_bytes, 1)
        ):
            data, offsets = batches.unpack(batch["bytes"])
            segments = anchors.split_segments(data, offsets, window_bytes, n_anchors)
            singleton_keys = batch["lone_keys"].flatten().to_numpy().view(np.uint64)
            segments, raw_bytes = (
                segments.where(~np.isin(segments.keys, singleton_keys)),
                data.tobytes(),
            )
            bounds = zip(segments.starts.tolist(), segments.stops.tolist())
            segment_bytes = [raw_bytes[start:stop] for start, stop in bounds]
            parent_keys = batch["key"].to_numpy().view(np.uint64)[segments.rows]
            columns = {
                "row_key": batch["row_key"].take(segments.rows),
                "start": segments.starts
                + (batch["start"].to_numpy() - offsets[:-1])[segments.rows],
                "size": segments.stops - segments.starts,
                "key": batches.combine_hashes(parent_keys, segments.keys).view(
                    np.int64
                ),
                "weight": segments.weights(raw_bytes, window_bytes),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, segment_bytes), pa.binary()
                ),
                "bytes": pa.array(segment_bytes, pa.binary()),
            }
            yield pa.record_batch(columns)

    return df.select("row_key", "start", "key", "bytes", "lone_keys").mapInArrow(
        split_batches, _SEGMENT_SCHEMA
    )


def _find_duplicate_spans(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``digest`` and duplicate ``spans`` of each distinct segment that has any."""

    def find_spans(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _batch_by_key(record_batches):
            data, offsets = batches.unpack(shard["bytes"])
            index = RunLengthIndex(data, offsets, shard["copies"].to_numpy())
            match_lengths = index.matching_statistics()
            starts = np.flatnonzero(match_lengths >= min_bytes)
            spans = _merge_spans(starts, starts + match_lengths[starts], offsets)
            span_batch = pa.record_batch({"digest": shard["digest"], "spans": spans})
            yield span_batch.filter(spans.value_lengths().to_numpy() > 0)

    return (
        segments.groupBy("key", "digest", "bytes")
        .agg(count("*").alias("copies"), F.sum("weight").alias("weight"))
        .withColumn("weight", F.sum("weight").over(Window.partitionBy("key")))
        .where("weight > 1")
        .sortWithinPartitions("key")
        .mapInArrow(find_spans, f"digest binary, {_SPANS_FIELD}")
    )


def _batch_by_key(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows into index-sized batches without splitting a key group."""
    carryover = []
    for batch in record_batches:
        batch = pa.concat_batches([*carryover, batch])
        group_starts = batches.group_offsets(batch["key"].to_numpy())[:-1]
        _, offsets = batches.unpack(batch["bytes"])
        for group_slice in batches.batch_slices(
            np.diff(offsets[group_starts]), _INDEX_BYTES
        ):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        carryover = [batch[group_starts[-1] :]]
    yield from carryover


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Merge sorted buffer spans that overlap or touch, and return row-relative spans per row."""
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    max_stops = np.maximum.accumulate(stops)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts[1:] > max_stops[:-1]) | (row_ids[1:] != row_ids[:-1])
    row_ids = row_ids[is_first]
    starts = starts[is_first]
    stops = max_stops[np.roll(is_first, -1)]
    relative_bounds = [starts - offsets[row_ids], stops - offsets[row_ids]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "stop"])
    list_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def _remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
    data, offsets = batches.unpack(texts)

    def to_buffer_offsets(span_lists: pa.Array) -> list[np.ndarray]:
        row_starts = offsets[:-1].repeat(
            span_lists.value_lengths().fill_null(0).to_numpy()
        )
        return [
            span_lists.flatten().field(name).to_numpy() + row_starts
            for name in ("start", "stop")
        ]

    starts, stops = to_buffer_offsets(marks)
    order = np.argsort(starts)
    spans = _merge_spans(starts[order], stops[order], offsets)
    starts, stops = to_buffer_offsets(spans)
    retained_bytes = np.concatenate(
        [data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])]
    )
    cumulative_removed = batches.sizes_to_offsets(stops - starts)[
        spans.offsets.to_numpy()
    ]
    retained_bytes = batches.pack(retained_bytes, offsets - cumulative_removed)
    return pa.StructArray.from_arrays([spans, retained_bytes], ["spans", "kept"])
