"""Residual sums for tree growing, computed from sorted points or histograms of binned points.

A model with at most ``max_bins`` points has one bin per value, so both methods give the same splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lapcast.models.trees import LEAF, SplitCandidates, CandidateSelector

CLOSED_NODE = -1
# The nodes of a level are processed in chunks whose histogram has at most this many cells.
MAX_HISTOGRAM_CELLS = 500_000


class SortedPoints:
    """Training points for a batch of models, sorted per feature by open node and then by value.

    A single cumulative sum then gives the left-side sums of every candidate split in the batch.
    """

    def __init__(self, model, features, target, weight):
        self._model = model
        self._features = features
        self._weight = weight
        self._residual = target.copy()
        self._equal_weights = weight.min() == weight.max()
        self._model_sizes = np.bincount(model)
        self._model_starts = self._model_sizes.cumsum() - self._model_sizes
        differs = features != features[self._model_starts[model]]
        self._varies = np.logical_or.reduceat(differs, self._model_starts)
        self._full_order = np.array(
            [np.lexsort((values, model)) for values in features.T]
        )
        self._n_growing = 0

    def open_roots(self, models: np.ndarray) -> None:
        weighted_residual = self._weight * self._residual
        max_abs_residual = np.maximum.reduceat(
            np.abs(weighted_residual), self._model_starts
        )
        self._unit = fixed_point_unit(max_abs_residual * self._model_sizes)[self._model]
        self._pull = np.rint(weighted_residual / self._unit).astype(np.int64)
        if len(models) != self._n_growing:
            self._restrict_to(models)
        self._order, self._values = self._root_order, self._root_values
        self._sizes = self._model_sizes[models]

    def cuts(self, shortlist: CandidateSelector) -> Iterator[SplitCandidates]:
        last = self._sizes.cumsum() - 1
        residual_sums = _segmented_cumsum(self._pull.take(self._order), self._sizes)
        totals = residual_sums * self._unit.take(self._order[0])
        # With equal weights, the counts match in every feature's sort order, so one row is enough.
        count_order = self._order[:1] if self._equal_weights else self._order
        counts = _segmented_cumsum(self._weight.take(count_order), self._sizes).astype(
            float
        )
        yield SplitCandidates(
            total=totals[0, last],
            count=counts[0, last],
            width=self._sizes,
            feature=np.broadcast_to(self._slots[:, None], totals.shape),
            below=self._values,
            above=_next_in_segment(self._values, last),
            left_total=totals,
            left_count=counts,
        )

    def descend(
        self, feature: np.ndarray, threshold: np.ndarray, step: np.ndarray
    ) -> None:
        points, is_split = self._order[0], feature != LEAF
        node = np.arange(len(feature)).repeat(self._sizes)
        np.subtract.at(self._residual, points, step.take(node))
        if not is_split.any():
            return
        split_values = self._features.take(
            points * self._features.shape[1] + feature.take(node)
        )
        goes_right = split_values > threshold.take(node)
        side = np.empty(len(self._model), np.int8)
        side[points] = np.where(is_split.take(node), goes_right, np.int8(CLOSED_NODE))
        sides = side.take(self._order)
        indices = np.hstack(
            [np.flatnonzero(sides == s).reshape(len(sides), -1) for s in (0, 1)]
        )
        self._order, self._values = self._order.take(indices), self._values.take(
            indices
        )
        n_right = np.bincount(node, goes_right)[is_split].astype(int)
        self._sizes = np.concatenate([self._sizes[is_split] - n_right, n_right])

    def _restrict_to(self, models: np.ndarray) -> None:
        """Exclude finished models and any features that no remaining model can split on."""
        varies = self._varies[models].any(axis=0)
        self._slots = np.flatnonzero(varies) if varies.any() else np.array([0])
        self._root_order = self._full_order[self._slots].compress(
            np.isin(self._model, models), 1
        )
        self._root_order = np.ascontiguousarray(self._root_order)
        self._root_values = self._features[self._root_order, self._slots[:, None]]
        self._n_growing = len(models)


class Bins(NamedTuple):
    """The min and max value of each bin, indexed by model, feature and bin. Unused bins hold inf."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, n_models: int, n_features: int, max_bins: int) -> Bins:
        """Allocate unused bins, with ``max_bins`` rounded up to a power of two."""
        return cls(
            *np.full(
                (2, n_models, n_features, 1 << (max_bins - 1).bit_length()), np.inf
            )
        )

    @classmethod
    def of_one_model(
        cls, features: np.ndarray, weight: np.ndarray, max_bins: int
    ) -> Bins:
        """Build weighted quantile bins, or one bin per distinct value if ``max_bins`` allows."""
        low, high = cls.empty(1, features.shape[1], max_bins)
        for slot, column in enumerate(features.T):
            values, rank = np.unique(column, return_inverse=True)
            counts = np.bincount(rank, weight)
            quantile = (counts.cumsum() - counts) * max_bins // counts.sum()
            starts = np.unique(
                values if len(values) <= max_bins else quantile, return_index=True
            )[1]
            low[0, slot, : len(starts)] = values[starts]
            high[0, slot, : len(starts)] = values[
                np.append(starts[1:], len(values)) - 1
            ]
        return cls(low, high)

    def numbers(self, model: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, using a vectorized binary search."""
        stride = n_bins = self.high.shape[2]
        flat_index = (
            model[:, None] * features.shape[1] + np.arange(features.shape[1])
        ) * n_bins
        while stride := stride // 2:
            flat_index += stride * (self.high.take(flat_index + stride - 1) < features)
        return (flat_index % n_bins).astype(np.min_scalar_type(n_bins - 1))


class Block:
    """A block of points, stored as bin indices or raw values, with each point's open node."""

    def __init__(self, model, values, weight, residual):
        self.model = model
        self.values = values
        self.weight = weight
        self.residual = residual

    def open_roots(self, root_by_model: np.ndarray) -> None:
        self.node = root_by_model.take(self.model)

    def descend(self, feature, threshold, step, children) -> None:
        if step.any():
            self.residual = self.residual - step.take(self.node)
        if children.max() != CLOSED_NODE:
            row_starts = np.arange(0, self.values.size, self.values.shape[1])
            split_values = self.values.take(row_starts + feature.take(self.node))
            self.node = children.take(
                2 * self.node + (split_values > threshold.take(self.node))
            )

    def sums(self, points: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return two rows for the given points: fixed-point weighted residuals, and weights."""
        weight = self.weight[points]
        weighted_residual = np.rint(
            weight * self.residual[points] / units.take(self.model[points])
        )
        return np.array([weighted_residual.astype(np.int64), weight])

    def histogram(self, nodes: range, n_bins: int, units: np.ndarray) -> np.ndarray:
        """Aggregate the ``sums`` of the points in the given nodes by node, feature and bin."""
        points = np.flatnonzero((self.node >= nodes.start) & (self.node < nodes.stop))
        histogram = np.zeros((2, len(nodes), self.values.shape[1], n_bins), np.int64)
        weighted_residual, weight = self.sums(points, units)
        node_starts = (self.node[points] - nodes.start) * histogram[0, 0].size
        for slot, bins in enumerate(self.values[points].T):
            cells = node_starts + bins + slot * n_bins
            np.add.at(histogram[0].ravel(), cells, weighted_residual)
            np.add.at(histogram[1].ravel(), cells, weight)
        return histogram


class BlockPoints:
    """Routes the points of a ``Block``, or any object with its interface, through the trees.

    Per-node arrays are padded with a final element, which points in ``CLOSED_NODE`` index.
    """

    def __init__(self, block: Block, units: np.ndarray):
        self._block, self._units = block, units

    def open_roots(self, models: np.ndarray) -> None:
        root_by_model = np.full(len(self._units), CLOSED_NODE)
        root_by_model[models] = np.arange(len(models))
        self._block.open_roots(root_by_model)
        self._model_of_node = models

    def descend(
        self, feature: np.ndarray, threshold: np.ndarray, step: np.ndarray
    ) -> None:
        split_nodes = np.flatnonzero(feature != LEAF)
        children = np.full((len(feature) + 1, 2), CLOSED_NODE)
        children[split_nodes] = np.arange(2 * len(split_nodes)).reshape(2, -1).T
        self._block.descend(
            *(np.append(a, 0) for a in (feature, threshold, step)), children
        )
        self._model_of_node = np.tile(self._model_of_node[split_nodes], 2)


class BinnedPoints(BlockPoints):
    """Binned training points, which are split at bin boundaries."""

    def __init__(self, block: Block, bins: Bins, units: np.ndarray):
        super().__init__(block, units)
        self._bins = bins
        self._of_level = None
        self._of_parents = None

    def cuts(self, shortlist: CandidateSelector) -> Iterator[SplitCandidates]:
        nodes = range(len(self._model_of_node))
        n_bins = self._bins.low.shape[2]
        for chunk in self._lots():
            if chunk == nodes and self._of_parents is not None:
                # Histogram subtraction: the right child is the parent minus the left child.
                left = self._block.histogram(
                    nodes[: len(nodes) // 2], n_bins, self._units
                )
                histogram = np.concatenate([left, self._of_parents - left], axis=1)
            else:
                histogram = self._block.histogram(chunk, n_bins, self._units)
            self._of_level = histogram if chunk == nodes else None
            models = self._model_of_node[chunk.start : chunk.stop]
            yield self._with_values(
                splits_from_histogram(*histogram, self._units[models]), models
            )

    def descend(
        self, feature: np.ndarray, threshold: np.ndarray, step: np.ndarray
    ) -> None:
        is_split = feature != LEAF
        has_parents = self._of_level is not None and is_split.any()
        self._of_parents, self._of_level = (
            self._of_level[:, is_split] if has_parents else None
        ), None
        just_above = np.nextafter(threshold, np.inf)[:, None].repeat(
            self._bins.low.shape[1], 1
        )
        first_right_bin = self._bins.numbers(self._model_of_node, just_above).astype(
            int
        )
        super().descend(
            feature, first_right_bin[np.arange(len(feature)), feature] - 1, step
        )

    def _lots(self) -> Iterator[range]:
        nodes = range(len(self._model_of_node))
        chunk_size = max(MAX_HISTOGRAM_CELLS // self._bins.low[0].size, 1)
        return (nodes[start : start + chunk_size] for start in nodes[::chunk_size])

    def _with_values(
        self, cuts: SplitCandidates, models: np.ndarray
    ) -> SplitCandidates:
        """Replace the bin indices on either side of each candidate split with feature values."""
        model = models.repeat(cuts.width)
        below = self._bins.high[model, cuts.feature, cuts.below]
        return cuts._replace(
            below=below, above=self._bins.low[model, cuts.feature, cuts.above]
        )


def splits_from_histogram(
    residual_sums: np.ndarray, weights: np.ndarray, units: np.ndarray
) -> SplitCandidates:
    """Build candidate splits, scaled by each node's unit. ``below`` and ``above`` are bin indices."""
    nonempty = node, slot, bin_index = np.unravel_index(
        np.flatnonzero(weights > 0), weights.shape
    )
    width = np.bincount(node)
    segment_ends = np.flatnonzero(np.diff(node, append=-1) | np.diff(slot, append=-1))
    sizes = np.diff(segment_ends, prepend=-1)
    totals = _segmented_cumsum(residual_sums[nonempty][None], sizes) * units[node]
    counts = _segmented_cumsum(weights[nonempty][None], sizes).astype(float)
    return SplitCandidates(
        total=totals[0, width.cumsum() - 1],
        count=counts[0, width.cumsum() - 1],
        width=width,
        feature=slot[None],
        below=bin_index[None],
        above=_next_in_segment(bin_index[None], segment_ends),
        left_total=totals,
        left_count=counts,
    )


def fixed_point_unit(bound: np.ndarray) -> np.ndarray:
    """Return the smallest power-of-two unit in which sums up to ``bound`` fit a 64-bit integer.

    Residuals are summed as integers because integer sums are exact. Rounding could otherwise flip
    a near-tied split and make a model depend on row order or on the other races in its batch.
    """
    return np.ldexp(1.0, np.maximum(np.frexp(bound)[1], -900) - 61)


def _segmented_cumsum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute integer cumulative sums per segment. All rows must have the same segment totals.

    Overwrites ``values`` in place.
    """
    starts = sizes[:-1].cumsum()
    totals = np.diff(values[0].cumsum().take(starts - 1), prepend=0)
    for row in values:
        row[starts] -= totals
    return values.cumsum(axis=1, out=values)


def _next_in_segment(values: np.ndarray, segment_ends: np.ndarray) -> np.ndarray:
    """Return each column's right neighbour, or the column itself at the end of a segment."""
    next_values = np.empty_like(values, order="C")
    next_values[:, :-1] = values[:, 1:]
    for row, source_row in zip(next_values, values):
        row[segment_ends] = source_row.take(segment_ends)
    return next_values
