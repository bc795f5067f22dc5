"""Model fitting and scoring within a single Spark task, on Arrow batches partitioned by model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapcast.models.packing import NODE_FIELDS, pack_nodes
from lapcast.models.points import (
    BinnedPoints,
    Bins,
    Block,
    SortedPoints,
    fixed_point_unit,
)
from lapcast.models.trees import LEAF, Nodes, BoostingSettings, find_leaves, grow_trees


class FitOptions(NamedTuple):
    """The optional arguments of ``fit_and_score``."""

    stages: Sequence[int] = ()
    keep_nodes: bool = False
    pack_trees: bool = False


def fit_partition(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], options: FitOptions
) -> Iterator[pa.RecordBatch]:
    """Fit and score the models in a partition that is sorted by the model keys.

    Each row is returned with its predictions. A model's first row also holds the model summary.
    """
    for table, starts in _batch_by_model(batches, keys):
        n_points = np.add.reduceat(table["weight"].to_numpy() > 0, starts, dtype=int)
        max_bins = pc.struct_field(table["boosting"], "max_bins").to_numpy()[starts]
        # With at most max_bins points, binning has no effect: each value gets its own bin.
        is_binned = (n_points > max_bins) & (max_bins > 0)
        binned_models = np.flatnonzero(is_binned)
        offsets = np.append(starts, len(table))
        for start, stop in pairwise(
            np.unique([0, *binned_models, *(binned_models + 1), len(starts)])
        ):
            rows = table[offsets[start] : offsets[stop]]
            sizes = np.diff(offsets[start : stop + 1])
            yield from _fit_model_batch(
                rows, sizes, is_binned[start], options
            ).to_batches()


def _fit_model_batch(
    table: pa.Table, sizes: np.ndarray, is_binned: bool, options: FitOptions
) -> pa.Table:
    model = np.arange(len(sizes)).repeat(sizes)
    features = to_matrix(table["features"])
    is_first = np.diff(model, prepend=-1) > 0
    settings = to_settings(table["boosting"].filter(is_first), features.shape[1])
    weight = table["weight"].to_numpy().astype(np.int64)
    is_train = weight > 0
    train_arrays = (
        column[is_train]
        for column in (model, features, table["target"].to_numpy(), weight)
    )
    points = (
        build_binned_points(*train_arrays, settings)
        if is_binned
        else SortedPoints(*train_arrays)
    )

    scores = ScoreAccumulator(model, len(sizes), features, options.stages)
    summary = ModelSummary(len(sizes), features.shape[1], options)
    for tree_no, nodes in enumerate(grow_trees(points, settings)):
        scores.add(tree_no, nodes)
        summary.add(tree_no, nodes)
    summary_col = summary.to_arrow().take(pa.array(model, mask=~is_first))
    return scores.appended_to(table).append_column("model", summary_col)


def build_binned_points(
    model, features, target, weight, settings: BoostingSettings
) -> BinnedPoints:
    """Bin all training points of a single model."""
    bins = Bins.of_one_model(features, weight, int(settings.max_bins[0]))
    units = fixed_point_unit(np.array([weight.sum() * np.abs(target).max()]))
    return BinnedPoints(
        Block(model, bins.numbers(model, features), weight, target), bins, units
    )


class ScoreAccumulator:
    """Accumulates row predictions tree by tree and records them at each of the ``stages``."""

    def __init__(self, model: np.ndarray, n_models: int, features: np.ndarray, stages):
        self._model = model
        self._n_models = n_models
        self._features = features
        self._stages = np.array(stages, int)
        self._predicted = np.zeros(len(model))
        self._staged = np.zeros((len(stages), len(model)))

    def add(self, tree_no: int, nodes: Nodes) -> None:
        roots = np.flatnonzero(nodes.node_no == 1)
        root_by_model = np.full(self._n_models, -1)
        root_by_model[nodes.model[roots]] = roots
        row_indices = np.flatnonzero(root_by_model[self._model] >= 0)
        tree_arrays = nodes.feature, nodes.threshold, nodes.left, nodes.right
        leaves = find_leaves(
            *tree_arrays,
            root_by_model[self._model[row_indices]],
            row_indices,
            self._features,
        )
        self._predicted[row_indices] += nodes.step[leaves]
        self._staged[self._stages >= tree_no] = self._predicted

    def appended_to(self, table: pa.Table) -> pa.Table:
        table = table.append_column("predicted_s", pa.array(self._predicted))
        return table.append_column("staged_s", to_list_array(self._staged.T))


class ModelSummary:
    """Tracks split counts and total gain per model and feature, and optionally the tree nodes."""

    def __init__(self, n_models: int, n_features: int, options: FitOptions):
        self._n_splits = np.zeros((n_models, n_features), np.int64)
        self._gains = np.zeros((n_models, n_features))
        self._options, self._kept = options, []

    def add(self, tree_no: int, nodes: Nodes) -> None:
        is_split = nodes.feature != LEAF
        flat_indices = (
            nodes.model[is_split] * self._gains.shape[1] + nodes.feature[is_split]
        )
        np.add.at(self._n_splits.ravel(), flat_indices, 1)
        np.add.at(self._gains.ravel(), flat_indices, nodes.gain[is_split])
        if self._options.keep_nodes or self._options.pack_trees or tree_no == 0:
            fields = nodes.node_no, nodes.feature, nodes.threshold, nodes.step
            self._kept.append(
                (nodes.model.astype(np.int32), *fields, nodes.count.astype(np.int64))
            )

    def to_arrow(self) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [
                to_list_array(self._n_splits),
                to_list_array(self._gains),
                self._listed(),
                self._packed(),
            ],
            ["n_splits", "gains", "nodes", "trees"],
        )

    def _listed(self) -> pa.ListArray:
        trees = self._kept if self._options.keep_nodes else self._kept[:1]
        model, *fields = map(np.concatenate, zip(*trees))
        tree_no = np.arange(len(trees)).repeat([len(tree[0]) for tree in trees])
        sort_order = np.argsort(model, kind="stable")
        nodes = pa.StructArray.from_arrays(
            [f[sort_order] for f in (tree_no, *fields)], NODE_FIELDS
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.bincount(model).cumsum()), nodes
        )

    def _packed(self) -> pa.StructArray:
        struct_type = pa.struct(
            {"n_trees": pa.int32(), "n_nodes": pa.int32(), "packed": pa.binary()}
        )
        if not self._options.pack_trees:
            return pa.nulls(len(self._gains), struct_type)
        model, *fields = map(np.concatenate, zip(*self._kept))
        packed = []
        for indices in np.split(
            np.argsort(model, kind="stable"), np.bincount(model).cumsum()[:-1]
        ):
            node_no, *rest = (field.take(indices) for field in fields)
            packed.append(
                (
                    int((node_no == 1).sum()) - 1,
                    len(indices),
                    pack_nodes(node_no, *rest),
                )
            )
        return pa.array(packed, struct_type)


def to_matrix(list_col: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert a list column to a matrix, padding short and null lists with zeros."""
    lengths = pc.list_value_length(list_col).fill_null(0).to_numpy()
    matrix = np.zeros((len(lengths), width or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        list_col
    ).to_numpy()
    return matrix


def to_settings(boosting: pa.ChunkedArray, n_features: int) -> BoostingSettings:
    """Convert a ``boosting`` column with one row per model to ``BoostingSettings`` arrays."""
    *scalars, signs = (
        pc.struct_field(boosting, name) for name in BoostingSettings._fields
    )
    return BoostingSettings(
        *(column.to_numpy() for column in scalars), to_matrix(signs, n_features)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _batch_by_model(batches: Iterable[pa.RecordBatch], keys: Sequence[str]):
    """Yield tables aligned to model boundaries, with the start offset of each model."""
    buffer = None
    for batch in batches:
        incoming = pa.Table.from_batches([batch])
        if buffer is not None:
            *starts, last_start = _model_starts(buffer, keys)
            if starts:
                yield buffer.slice(0, last_start), np.array(starts)
            incoming = pa.concat_tables([buffer.slice(last_start), incoming])
        buffer = incoming
    if buffer is not None:
        yield buffer, _model_starts(buffer, keys)


def _model_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))
