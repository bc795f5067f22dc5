"""Distributed exact split search for single-feature models that have no ``max_bins``.

The points are sorted once, so every node covers a contiguous range. Each tree level takes two
passes and no shuffle: the blocks first return their per-node sums, then use the prefix sums, node
totals and boundary values from the driver to find their best splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np

from lapcast.models.points import CLOSED_NODE, Block, BlockPoints
from lapcast.models.trees import TIE_TOLERANCE, SplitCandidates, CandidateSelector


class SortedBlocks(BlockPoints):
    """Distinct points in sorted blocks. Splits are compared by plain squared loss."""

    def cuts(self, shortlist: CandidateSelector) -> Iterator[SplitCandidates]:
        summaries = self._block.each(partial(_summarize_segments, units=self._units))
        segments = sorted(segment for summary in summaries for segment in summary)
        totals = np.zeros((len(self._model_of_node), 2), np.int64)
        segment_context = {}
        for (node, first, last, sums), next_segment in zip(
            segments, [*segments[1:], [CLOSED_NODE]]
        ):
            next_value = next_segment[1] if next_segment[0] == node else last
            segment_context[node, first] = totals[node].copy(), next_value
            totals[node] += sums

        search = partial(
            _find_candidate_splits,
            units=self._units,
            totals=totals,
            around=segment_context,
        )
        candidates = sorted(
            split for splits in self._block.each(search) for split in splits
        )
        node, below, above, left_sum, left_count = map(np.array, zip(*candidates))
        unit = self._units[self._model_of_node]
        yield SplitCandidates(
            total=totals[:, 0] * unit,
            count=totals[:, 1].astype(float),
            width=np.bincount(node),
            feature=np.zeros_like(node)[None],
            below=below[None],
            above=above[None],
            left_total=(left_sum * unit[node])[None],
            left_count=left_count[None].astype(float),
        )


def _iter_node_segments(
    block: Block, units: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each open node in the block with the feature values and sums of its points."""
    for indices in np.split(
        np.arange(len(block.node)), np.flatnonzero(np.diff(block.node)) + 1
    ):
        if (node := int(block.node[indices[0]])) != CLOSED_NODE:
            yield node, block.values[indices, 0], block.sums(indices, units)


def _summarize_segments(block: Block, units: np.ndarray) -> list[tuple]:
    return [
        (node, values[0], values[-1], sums.sum(1).tolist())
        for node, values, sums in _iter_node_segments(block, units)
    ]


def _find_candidate_splits(
    block: Block, units: np.ndarray, totals: np.ndarray, around: dict
) -> list[tuple]:
    """Return, per node, the splits that tie with the block's best and beat all lower thresholds."""
    candidates = []
    for node, values, sums in _iter_node_segments(block, units):
        (prefix_sums, next_value), (node_sum, count) = around[node, values[0]], totals[
            node
        ].astype(float)
        left_sum, left_count = prefix_sums[:, None] + sums.cumsum(1)
        centered_sum = left_sum - node_sum * left_count / count
        gain = (
            centered_sum**2
            / np.maximum(left_count * (count - left_count), 1)
            * (left_count < count)
        )
        is_new_max = np.diff(np.maximum.accumulate(gain), prepend=-1) > 0
        above = np.append(values[1:], next_value)
        for i in np.flatnonzero(
            is_new_max & (gain >= gain.max() * (1 - 2 * TIE_TOLERANCE))
        ):
            candidates.append((node, values[i], above[i], left_sum[i], left_count[i]))
    return candidates
