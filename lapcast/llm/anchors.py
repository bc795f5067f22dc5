"""Split texts into overlapping segments so that identical windows get the same segment key.

A window's key is its minimizer (Roberts et al., 2004), the minimum hash of its fixed-length
substrings, so it depends only on the window's own bytes. Adjacent windows usually share a key. A
segment is a run of such windows, and every window of a text belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from lapcast.llm import batches

_BLOCK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Each segment's source row, byte range in the concatenated texts, and key."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        """Return the segments selected by ``mask``."""
        return Segments(*[column[mask] for column in self])

    def weights(self, data: bytes, window: int) -> np.ndarray:
        """Return 2 for each segment that may contain a duplicate window, and 1 otherwise.

        All windows in a segment overlap its middle, so a repeated window also repeats the middle.
        """
        ends = np.minimum(self.starts + window, self.stops - window + 32)
        bounds = zip((self.stops - window).tolist(), ends.tolist(), self.stops.tolist())
        repeat_positions = [
            data.find(data[middle:end], middle + 1, stop)
            for middle, end, stop in bounds
        ]
        return np.where(np.array(repeat_positions) < 0, 1, 2)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, n_anchors: int
) -> Segments:
    """Split texts into segments, choosing each window's key from ``n_anchors`` substrings.

    Fewer (and therefore longer) anchors produce more, shorter segments with more selective keys.
    """
    changes, keys = _find_key_changes(data, window, n_anchors)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, offsets, window_ends]))
    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    # Only periodic text keeps one key for more than n_anchors windows; split it at that interval.
    counts = np.where(
        boundaries[:-1] < window_ends[rows], -(-np.diff(boundaries) // n_anchors), 0
    )
    run_idx = np.arange(len(counts)).repeat(counts)
    starts = (
        boundaries[run_idx]
        + batches.concat_ranges(np.zeros_like(counts), counts) * n_anchors
    )
    stops = np.minimum(starts + n_anchors, boundaries[run_idx + 1]) + window - 1
    return Segments(
        rows[run_idx],
        starts,
        stops,
        keys[np.searchsorted(changes, starts, "right") - 1],
    )


def _find_key_changes(
    data: np.ndarray, window: int, n_anchors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and keys of windows whose key differs from the previous window's."""
    positions = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        block = data[start : start + _BLOCK_SIZE + window - 1].astype(np.uint64)
        minimizers = _sliding_reduce(
            _sliding_reduce(block, window - n_anchors + 1, _hash_pair),
            n_anchors,
            np.minimum,
        )
        changes = batches.group_offsets(minimizers)[:-1]
        positions.append(start + changes)
        keys.append(minimizers[changes])
    changes = batches.group_offsets(np.concatenate(keys))[:-1]
    return np.concatenate(positions)[changes], np.concatenate(keys)[changes]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    # Cheaper than ``batches.combine_hashes``. A collision only groups unrelated segments together.
    hashes = first * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 32
    hashes += second
    return hashes
