"""Split selection and leaf values for gradient boosting with squared loss.

Follows Friedman (2001), with the L2 leaf penalty of Chen and Guestrin (2016). A node with
residual sum G and count N has value G / (N + penalty). Under a monotone constraint, the child
values of a split must be correctly ordered, and their midpoint bounds all of their descendants.

Training never reads rows directly. The sums come from a ``Points`` object, which computes them
either within a task or with a Spark aggregation, so both paths fit the same model. Every array
covers a whole batch of models, whose trees are grown together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np

LEAF = -1
# Gains this close to the best are ties, broken by feature order and then by lowest threshold.
TIE_TOLERANCE = 1e-9
# Smaller gains (in squared seconds) and steps (in seconds) are rounding noise.
MIN_GAIN = 1e-18
MIN_STEP = 1e-12


class BoostingSettings(NamedTuple):
    """Per-model settings. ``signs`` has one column per feature; ``max_bins`` of 0 is unlimited."""

    n_trees: np.ndarray
    learning_rate: np.ndarray
    max_depth: np.ndarray
    max_bins: np.ndarray
    penalty: np.ndarray
    signs: np.ndarray


class SplitCandidates(NamedTuple):
    """Candidate splits for a contiguous range of open nodes.

    The first three fields have one element per node. The others are matrices with ``width``
    adjacent columns per node; ``below`` and ``above`` are the values on either side of the split.
    """

    total: np.ndarray
    count: np.ndarray
    width: np.ndarray
    feature: np.ndarray
    below: np.ndarray
    above: np.ndarray
    left_total: np.ndarray
    left_count: np.ndarray


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays. A leaf is its own ``left`` and ``right`` child."""

    model: np.ndarray
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    step: np.ndarray
    count: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray


# Filters a single row of candidates, for a slice of the open nodes, to those that decide the splits.
CandidateSelector = Callable[[SplitCandidates, slice], SplitCandidates]


class Points(Protocol):
    """The training points of a batch of models, with their residuals."""

    def open_roots(self, models: np.ndarray) -> None:
        """Start a new tree, assigning the points of ``models[i]`` to open node i."""

    def cuts(self, shortlist: CandidateSelector) -> Iterator[SplitCandidates]:
        """Yield the open nodes' candidate splits and residual sums, in order and in bounded chunks.

        If candidates are expensive to transfer, only those selected by ``shortlist`` are needed.
        """

    def descend(
        self, feature: np.ndarray, threshold: np.ndarray, step: np.ndarray
    ) -> None:
        """Subtract leaf steps from the residuals, and open all left and then all right children."""


class _Level(NamedTuple):
    """The open nodes at one depth, with the value bounds imposed by monotone constraints."""

    model: np.ndarray
    node_no: np.ndarray
    count: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _BestSplits(NamedTuple):
    """The best split for each node of a level that has enough gain to be split."""

    node: np.ndarray
    gain: np.ndarray
    total: np.ndarray
    feature: np.ndarray
    below: np.ndarray
    above: np.ndarray
    left_total: np.ndarray
    left_count: np.ndarray


def grow_trees(points: Points, settings: BoostingSettings) -> Iterator[Nodes]:
    """Yield tree 0, 1, ... of all models. Tree 0 is a single leaf with the mean label.

    A model stops early once a tree no longer changes it.
    """
    models = np.arange(len(settings.n_trees))
    zeros = np.zeros(len(models))
    baseline_settings = settings._replace(
        learning_rate=zeros + 1, max_depth=zeros, penalty=zeros
    )
    yield _grow_tree(points, models, baseline_settings)

    for tree_no in range(1, int(settings.n_trees.max()) + 1):
        models = models[settings.n_trees[models] >= tree_no]
        if not len(models):
            return
        if not settings.signs[models].any():
            settings = settings._replace(signs=np.zeros_like(settings.signs))
        nodes = _grow_tree(points, models, settings)
        yield nodes
        roots = slice(len(models))
        models = models[
            (nodes.feature[roots] != LEAF) | (np.abs(nodes.step[roots]) > MIN_STEP)
        ]


def find_leaves(
    feature, threshold, left, right, roots, rows, values: np.ndarray
) -> np.ndarray:
    """Traverse the trees from ``roots`` and return the leaves for the given rows of ``values``."""
    row_starts = rows * values.shape[1]
    node = roots + np.zeros_like(rows)
    children = np.column_stack([left, right])
    while (split_feature := feature.take(node)).max(initial=LEAF) != LEAF:
        node = children.take(
            2 * node + (values.take(row_starts + split_feature) > threshold.take(node))
        )
    return node


def _grow_tree(points: Points, models: np.ndarray, settings: BoostingSettings) -> Nodes:
    points.open_roots(models)
    chunks = list(
        points.cuts(partial(_select_root_candidates, models=models, settings=settings))
    )
    total, count = (
        np.concatenate(sums) for sums in zip(*[cuts[:2] for cuts in chunks])
    )
    level = _init_root_level(models, total, count, settings)

    nodes_by_depth: list[Nodes] = []
    while True:
        depth = len(nodes_by_depth)
        nodes = _make_leaves(
            level, settings, first_index=sum(len(prev.model) for prev in nodes_by_depth)
        )
        nodes_by_depth.append(nodes)
        if (settings.max_depth[level.model] > depth).any():
            if depth:
                chunks = points.cuts(
                    partial(_select_candidates, level=level, settings=settings)
                )
            splits = _find_level_splits(chunks, level, settings, depth)
            _apply_splits(nodes, splits)
        points.descend(nodes.feature, nodes.threshold, nodes.step)
        if (nodes.feature == LEAF).all():
            return Nodes(*map(np.concatenate, zip(*nodes_by_depth)))
        level = _build_child_level(level, splits, settings)


def _init_root_level(
    models: np.ndarray, total: np.ndarray, count: np.ndarray, settings: BoostingSettings
) -> _Level:
    value = total / (count + settings.penalty[models])
    unbounded = count * np.inf
    return _Level(models, np.ones_like(models), count, value, -unbounded, unbounded)


def _select_root_candidates(
    cuts: SplitCandidates, lot: slice, models: np.ndarray, settings: BoostingSettings
) -> SplitCandidates:
    roots = _init_root_level(models[lot], cuts.total, cuts.count, settings)
    return _select_candidates(cuts, slice(None), roots, settings)


def _select_candidates(
    cuts: SplitCandidates, lot: slice, level: _Level, settings: BoostingSettings
) -> SplitCandidates:
    """Keep two candidates per node: the first to tie with the best, and the best (for its gain)."""
    node = np.arange(len(cuts.width)).repeat(cuts.width)
    starts = cuts.width.cumsum() - cuts.width
    (gains,) = _compute_split_gains(
        cuts, node, _Level(*[field[lot] for field in level]), settings
    )
    best = np.maximum.reduceat(gains, starts).take(node)
    indices = np.arange(len(node))
    first_indices = [
        np.minimum.reduceat(np.where(gains < min_gain, len(node), indices), starts)
        for min_gain in (best * (1 - TIE_TOLERANCE), best)
    ]
    selected = np.column_stack(first_indices).ravel()
    return SplitCandidates(
        *cuts[:2], np.full(len(starts), 2), *[field[:, selected] for field in cuts[3:]]
    )


def _make_leaves(level: _Level, settings: BoostingSettings, first_index: int) -> Nodes:
    n = len(level.model)
    return Nodes(
        model=level.model,
        node_no=level.node_no,
        feature=np.full(n, LEAF),
        threshold=np.zeros(n),
        step=level.value * settings.learning_rate[level.model],
        count=level.count,
        gain=np.zeros(n),
        left=np.arange(first_index, first_index + n),
        right=np.arange(first_index, first_index + n),
    )


def _find_level_splits(
    chunks: Iterable[SplitCandidates],
    level: _Level,
    settings: BoostingSettings,
    depth: int,
) -> _BestSplits:
    splits_by_chunk, offset = [], 0
    for cuts in chunks:
        nodes = _Level(*[field[offset : offset + len(cuts.width)] for field in level])
        splits = _select_best_splits(
            cuts, nodes, settings, settings.max_depth[nodes.model] > depth
        )
        splits_by_chunk.append(splits._replace(node=offset + splits.node))
        offset += len(cuts.width)
    return _BestSplits(*map(np.concatenate, zip(*splits_by_chunk)))


def _select_best_splits(
    cuts: SplitCandidates,
    level: _Level,
    settings: BoostingSettings,
    can_split: np.ndarray,
) -> _BestSplits:
    node = np.arange(len(cuts.width)).repeat(cuts.width)
    gains = _compute_split_gains(cuts, node, level, settings)
    best = np.full(len(cuts.width), -np.inf)
    np.maximum.at(best, node, gains.max(axis=0))
    # Splitting into two leaves incurs the penalty on the node's value twice.
    net_gain = best - settings.penalty[level.model] * level.value**2
    should_split = can_split & (net_gain > MIN_GAIN)

    is_tied = gains >= np.where(should_split, best * (1 - TIE_TOLERANCE), np.inf).take(
        node
    )
    tied_indices = np.flatnonzero(is_tied)
    first_tied = np.full(len(best), is_tied.size)
    np.minimum.at(first_tied, node.take(tied_indices, mode="wrap"), tied_indices)
    split_nodes = should_split.nonzero()[0]
    selected = first_tied.take(split_nodes)
    rows = selected // len(node)
    feature = cuts.feature[rows, selected - rows * len(node)]
    # Wrapping the index lets all features share a single row of counts.
    candidate_fields = cuts.below, cuts.above, cuts.left_total, cuts.left_count
    split_fields = [field.take(selected, mode="wrap") for field in candidate_fields]
    return _BestSplits(
        split_nodes,
        net_gain.take(split_nodes),
        cuts.total.take(split_nodes),
        feature,
        *split_fields,
    )


def _compute_split_gains(
    cuts: SplitCandidates, node: np.ndarray, level: _Level, settings: BoostingSettings
) -> np.ndarray:
    """Compute each candidate split's loss reduction, relative to keeping its node's value."""

    def per_candidate(per_node: np.ndarray) -> np.ndarray:
        return per_node.take(node)

    penalty = settings.penalty[level.model]
    hessian = cuts.count + 2 * penalty
    left_hessian = cuts.left_count + per_candidate(penalty)
    # A node's last candidate has an empty right side, so it is invalid and is masked out below.
    right_hessian = np.maximum(per_candidate(hessian) - left_hessian, 1.0)
    left_residual = cuts.left_total - left_hessian * per_candidate(level.value)
    right_residual = per_candidate(cuts.total - hessian * level.value) - left_residual
    left_delta = left_residual / left_hessian
    right_delta = right_residual / right_hessian
    gains = np.multiply(left_residual, left_delta, out=left_residual)
    gains += np.multiply(right_residual, right_delta, out=right_residual)
    is_valid = cuts.below < cuts.above

    if settings.signs.any():
        lower = per_candidate(level.low - level.value)
        upper = per_candidate(level.high - level.value)
        left_clipped = _clip(left_delta, lower, upper)
        right_clipped = _clip(right_delta, lower, upper)
        gains -= left_hessian * (left_delta - left_clipped) ** 2
        gains -= right_hessian * (right_delta - right_clipped) ** 2
        sign = settings.signs.take(
            per_candidate(level.model * settings.signs.shape[1]) + cuts.feature
        )
        value_diff = right_clipped - left_clipped
        is_valid &= (sign * value_diff >= 0) & (value_diff != 0)
    gains *= is_valid
    return gains


def _apply_splits(nodes: Nodes, splits: _BestSplits) -> None:
    """Convert the selected leaves of a level into internal nodes, in place."""
    split_nodes = splits.node
    below = splits.below
    above = splits.above
    midpoint = below / 2 + above / 2
    first_child = nodes.left[-1] + 1
    nodes.feature[split_nodes] = splits.feature
    nodes.threshold[split_nodes] = np.where(midpoint < above, midpoint, below)
    nodes.step[split_nodes] = 0.0
    nodes.gain[split_nodes] = splits.gain
    nodes.left[split_nodes] = np.arange(first_child, first_child + len(split_nodes))
    nodes.right[split_nodes] = nodes.left[split_nodes] + len(split_nodes)


def _build_child_level(
    level: _Level, splits: _BestSplits, settings: BoostingSettings
) -> _Level:
    split_nodes = splits.node
    parent = np.concatenate([split_nodes, split_nodes])
    total = np.concatenate([splits.left_total, splits.total - splits.left_total])
    count = np.concatenate(
        [splits.left_count, level.count[split_nodes] - splits.left_count]
    )
    node_no = np.concatenate(
        [2 * level.node_no[split_nodes], 2 * level.node_no[split_nodes] + 1]
    )
    model = level.model[parent]
    low = level.low[parent]
    high = level.high[parent]
    value = _clip(total / (count + settings.penalty[model]), low, high)

    if settings.signs.any():
        sign = settings.signs[level.model[split_nodes], splits.feature]
        side = np.concatenate([-sign, sign])
        midpoint = (value + np.roll(value, len(split_nodes))) / 2
        low = np.where(side > 0, midpoint, low)
        high = np.where(side < 0, midpoint, high)
    return _Level(model, node_no, count, value, low, high)


def _clip(value: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.minimum(np.maximum(value, low), high)
