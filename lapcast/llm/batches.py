"""Executor-side conversions between Arrow batches and flat NumPy arrays.

Variable-length rows are stored as a flat array of values plus the start offset of each row,
with the total length as the last offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lapcast.llm.corpus import text_or_empty

T = TypeVar("T")


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array], result_type: str, batch_bytes: int
) -> Column:
    """Apply ``compute`` to whole texts as an Arrow UDF, in batches of about ``batch_bytes``."""

    def compute_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(texts[row_slice])
                for row_slice in text_batch_slices(texts, batch_bytes)
            ]
        )

    return arrow_udf(compute_in_batches, result_type)(text_or_empty())


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the value."""
    # Each worker reuses its own copy of a broadcast value across tasks.
    cache = spark.sparkContext.broadcast([])

    def get() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into balanced batches. Only a batch's last row may push it over ``limit``."""
    offsets = sizes_to_offsets(sizes)
    total = max(int(offsets[-1]), 1)
    batch_ids = offsets[:-1] * -(-total // limit) // (total + 1)
    return (
        slice(start, stop)
        for start, stop in pairwise(group_offsets(batch_ids).tolist())
    )


def text_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return slices that group whole texts into batches of about ``batch_bytes``."""
    return batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes)


def rebatch_by_bytes(
    record_batches: Iterator[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``batch_bytes`` in ``column``."""
    return (
        batch[row_slice]
        for batch in record_batches
        for row_slice in text_batch_slices(batch[column], batch_bytes)
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def group_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def pack(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.Array:
    """Pack each row's values into a binary column, which the JVM treats as opaque bytes."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the vocabulary, word indices and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a well-distributed 64-bit hash."""
    # The constants come from the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
