"""Distributed model fitting, with one pass over the training points per tree level.

Each feature is binned once at exact quantiles. For each level the executors then sum residuals
by node, feature and bin, merge those histograms in a shuffle, and return each node's best splits.
Histogram size is bounded regardless of row count and tree depth. MLlib's gradient boosting works
similarly, but does not support monotone constraints.

A hyperparameter search fits so many models at once that any one of them fits within a task's share
of the points. The points are then partitioned by model, which does not increase any task's input
and needs no per-level passes. The trees, whose number grows with the models, stay in a table that
only executors read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial, reduce
from operator import add, attrgetter, methodcaller
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapcast.models.exact_search import SortedBlocks
from lapcast.models.in_task import (
    FitOptions,
    ScoreAccumulator,
    ModelSummary,
    to_matrix,
    to_settings,
    build_binned_points,
)
from lapcast.models.points import (
    BinnedPoints,
    Bins,
    Block,
    splits_from_histogram,
    fixed_point_unit,
)
from lapcast.models.trees import (
    SplitCandidates,
    Nodes,
    BoostingSettings,
    CandidateSelector,
    grow_trees,
)
from lapcast.operators.skew import Groups
from lapcast.session import checkpoint, get_max_model_rows

# The updated points are cached periodically, and checkpointed to shared storage less often.
TREES_PER_CACHE = 2
TREES_PER_CHECKPOINT = 20

_POINTS_PER_TASK = 1_000_000
_MIN_TASKS = 2
# Every block builds a full histogram, so it should have more points than the histogram has cells.
_POINTS_PER_BLOCK = 100_000
# Approximate number of histograms merged in each step of the tree reduction.
_FAN_IN = 32
_NODE_SCHEMA = """model_no bigint, tree_no bigint, place bigint, model bigint, node_no bigint,
    feature bigint, threshold double, step double, count double, gain double, `left` bigint,
    `right` bigint"""


class LargeModels(NamedTuple):
    """The trees of a batch of models, whose rows have a zero-based ``model_no``."""

    trees: list[Nodes]
    n_models: int
    n_features: int

    def results(
        self,
        df: DataFrame,
        options: FitOptions,
        scored_schema: StructType,
        summary_schema: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``scored`` rows and the ``summaries`` as DataFrames with the given schemas."""
        scored = df.mapInArrow(
            partial(self.scored, stages=options.stages), scored_schema
        )
        return scored, df.sparkSession.createDataFrame(
            self.summaries(options), summary_schema
        )

    def scored(self, batches: Iterable[pa.RecordBatch], stages: Sequence[int]):
        """Yield the batches with predictions appended and ``model_no`` dropped."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            features = to_matrix(table["features"], self.n_features)
            scores = ScoreAccumulator(
                table["model_no"].to_numpy(), self.n_models, features, stages
            )
            for tree_no, nodes in enumerate(self.trees):
                scores.add(tree_no, nodes)
            yield from scores.appended_to(table).drop_columns("model_no").to_batches()

    def summaries(self, options: FitOptions) -> pa.Table:
        """Return one row per model, with its ``model_no`` and its summary."""
        summary = ModelSummary(self.n_models, self.n_features, options)
        for tree_no, nodes in enumerate(self.trees):
            summary.add(tree_no, nodes)
        return pa.table({"model_no": range(self.n_models), "model": summary.to_arrow()})


class DistributedModels(NamedTuple):
    """Like ``LargeModels``, but stores the trees in a DataFrame with one row per node."""

    nodes: DataFrame
    n_features: int

    def results(
        self,
        df: DataFrame,
        options: FitOptions,
        scored_schema: StructType,
        summary_schema: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Score checkpointed rows in salted slices, replicating a model's trees to each slice."""
        to_model = partial(_nodes_to_model, n_features=self.n_features)

        def score(table: pa.Table, nodes: pa.Table) -> pa.Table:
            if not len(table):
                return pa.table({})
            table = table.drop_columns("_slice")
            renumbered = _with_model_no(table, pa.scalar(0)).to_batches()
            return pa.Table.from_batches(
                to_model(nodes).scored(renumbered, options.stages)
            )

        def summarize(nodes: pa.Table) -> pa.Table:
            return _with_model_no(
                to_model(nodes).summaries(options), nodes["model_no"][0]
            )

        sizes = (
            df.groupBy("model_no")
            .count()
            .toArrow()
            .sort_by("model_no")["count"]
            .to_pylist()
        )
        max_rows = max(get_max_model_rows(df.sparkSession), 1)
        n_slices = lit([math.ceil(size / max_rows) for size in sizes])[col("model_no")]
        # Salt by row ID so that even identical rows are spread across slices.
        salt = pmod(xxhash64(monotonically_increasing_id()), n_slices)
        # Cogroup keys hash to the same partition only if their integer types match on both sides.
        keys = {"model_no": col("model_no").cast("bigint"), "_slice": salt.cast("int")}
        replicated_nodes = self.nodes.withColumn(
            "_slice", explode(sequence(lit(0), n_slices - 1))
        )
        cogrouped = (
            df.withColumns(keys).groupBy(*keys).cogroup(replicated_nodes.groupBy(*keys))
        )
        summaries = self.nodes.groupBy("model_no").applyInArrow(
            summarize, summary_schema
        )
        return cogrouped.applyInArrow(score, scored_schema), summaries.hint("merge")


def fit_on_cluster(
    df: DataFrame, force_data_parallel: bool = True
) -> LargeModels | DistributedModels:
    """Fit all models together. With ``force_data_parallel``, no task gets all of a model's points."""
    points = df.where(col("weight") > 0)
    model_stats = points.groupBy("model_no").agg(
        F.first("boosting").alias("boosting"),
        count("*").alias("n_points"),
        F.max(F.size("features")).alias("n_features"),
        (F.sum("weight") * F.max(F.abs("target"))).alias("largest_sum"),
    )
    model_stats = model_stats.toArrow().sort_by("model_no")
    shape = len(model_stats), int(model_stats["n_features"].to_numpy().max())
    settings = to_settings(model_stats["boosting"], shape[1])
    units = fixed_point_unit(model_stats["largest_sum"].to_numpy())
    n_points = model_stats["n_points"].to_numpy()
    n_tasks = max(math.ceil(n_points.sum() / _POINTS_PER_TASK), _MIN_TASKS)
    if (
        not force_data_parallel
        and settings.max_bins.all()
        and n_points.max() <= n_points.sum() / n_tasks
    ):
        return DistributedModels(_fit_models_in_parallel(points, settings), shape[1])

    if settings.max_bins.all():
        bins = _compute_quantile_bins(
            points, Bins.empty(*shape, int(settings.max_bins.max()))
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            n_tasks, min(math.ceil(n_points.sum() / _POINTS_PER_BLOCK), parallelism)
        )
        blocks = DistributedBlocks(points.repartition(n_tasks), shape[1], bins)
        # On small inputs, task overhead dominates each level's runtime and a shuffle would double it.
        is_small = force_data_parallel and n_points.sum() <= get_max_model_rows(
            df.sparkSession
        )
        split_finder = (BinnedPoints if is_small else ShuffledHistograms)(
            blocks, bins, units
        )
    elif settings.max_bins.any():
        raise ValueError("Models with and without max_bins can't be fitted together.")
    else:
        sort_cols = "model_no", col("features")[0]
        mean = (F.sum(col("weight") * col("target")) / F.sum("weight")).alias("target")
        distinct_points = points.groupBy("model_no", "features").agg(
            F.sum("weight").alias("weight"), mean
        )
        sorted_points = distinct_points.repartitionByRange(
            n_tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        blocks = DistributedBlocks(sorted_points, 1)
        split_finder = SortedBlocks(blocks, units)
    with closing(blocks):
        return LargeModels(list(grow_trees(split_finder, settings)), *shape)


class ShuffledHistograms(BinnedPoints):
    """Binned points whose histograms stay on the executors. Only selected splits are collected."""

    def cuts(self, shortlist: CandidateSelector) -> Iterator[SplitCandidates]:
        for nodes in self._lots():
            node_slice = slice(nodes.start, nodes.stop)
            models = self._model_of_node[node_slice]
            n_bins = self._bins.low.shape[2]
            search = partial(
                _select_histogram_candidates,
                units=self._units[models],
                lot=node_slice,
                shortlist=shortlist,
            )
            candidates = self._block.search_histogram(
                search, nodes, n_bins, self._units
            )
            yield self._with_values(candidates, models)


class DistributedBlocks:
    """Blocks of points distributed across the cluster that behave as a single ``Block``.

    Updates are logged and replayed on each block in every pass, until they are materialized in the
    cached blocks. Checkpoints let the fit survive executor loss. The blocks are an RDD because a
    fit makes hundreds of short passes, and query planning would take longer than a pass.
    """

    def __init__(self, points: DataFrame, n_features: int, bins: Bins | None = None):
        points = points.select("model_no", "features", "weight", "target")
        pack = partial(_packed, n_features=n_features, bins=bins)
        packed_df = checkpoint(
            points.mapInArrow(pack, "arrays array<binary>, types array<string>")
        )
        self._blocks = packed_df.rdd.map(_unpack_block)
        self._cached = []
        self._moves, self._n_trees = [], 0

    def open_roots(self, *args) -> None:
        should_checkpoint = self._n_trees and self._n_trees % TREES_PER_CHECKPOINT == 0
        if should_checkpoint or self._n_trees % TREES_PER_CACHE == 0:
            updated_blocks = self._pass(
                attrgetter("model", "values", "weight", "residual")
            )
            self._blocks, self._moves = (
                updated_blocks.persist(StorageLevel.MEMORY_AND_DISK),
                [],
            )
            if should_checkpoint:
                self._blocks.checkpoint()
            # The next pass builds the new cache from the previous one, so only unpersist older ones.
            self._cached.append(self._blocks)
            self.close(keep=2)
        self._moves.append(methodcaller("open_roots", *args))
        self._n_trees += 1

    def descend(self, *args) -> None:
        self._moves.append(methodcaller("descend", *args))

    def histogram(self, *args) -> np.ndarray:
        histograms = self._pass(methodcaller("histogram", *args))
        depth = math.ceil(math.log(self._blocks.getNumPartitions(), _FAN_IN))
        return (
            histograms.treeReduce(add, depth) if depth > 1 else histograms.reduce(add)
        )

    def search_histogram(
        self, search: Callable[[np.ndarray], tuple], *args
    ) -> SplitCandidates:
        """Apply ``search`` to the merged ``histogram`` on an executor and collect the splits."""
        histograms = self._pass(methodcaller("histogram", *args)).mapPartitions(
            _merge_histograms
        )
        while (n_partitions := histograms.getNumPartitions()) > 1:
            histograms = histograms.repartition(
                math.ceil(n_partitions / _FAN_IN)
            ).mapPartitions(_merge_histograms)
        (fields,) = histograms.map(search).collect()
        return SplitCandidates(*fields)

    def each(self, compute: Callable[[Block], object]) -> list:
        """Apply ``compute`` to each block and collect the results in block order."""
        return self._pass(compute).collect()

    def close(self, keep: int = 0) -> None:
        """Unpersist the cached block RDDs, except for the ``keep`` most recent."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _pass(self, compute: Callable[[Block], object]) -> RDD:
        return self._blocks.map(
            partial(_replay_and_compute, moves=list(self._moves), compute=compute)
        )


def _fit_models_in_parallel(points: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Fit each model in its own partition and checkpoint the tree nodes to shared storage."""
    by_model = points.select(
        "model_no", "features", "weight", "target"
    ).repartitionById(len(settings.n_trees), col("model_no").cast("int"))
    return checkpoint(
        by_model.mapInArrow(partial(_fit_single_model, settings=settings), _NODE_SCHEMA)
    )


def _nodes_to_model(nodes: pa.Table, n_features: int) -> LargeModels:
    """Convert one model's fitted nodes to a single-model ``LargeModels`` batch."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("place", "ascending")])
    tree_boundaries = np.flatnonzero(nodes["place"].to_numpy() == 0)[1:]
    fields = [
        np.split(nodes[name].to_numpy(), tree_boundaries) for name in Nodes._fields
    ]
    return LargeModels([Nodes(*tree) for tree in zip(*fields)], 1, n_features)


def _with_model_no(table: pa.Table, model_no: pa.Scalar) -> pa.Table:
    model_no_col = pa.repeat(model_no, len(table))
    return table.set_column(
        table.schema.get_field_index("model_no"), "model_no", model_no_col
    )


def _fit_single_model(batches: Iterable[pa.RecordBatch], settings: BoostingSettings):
    """Fit one model on the batches and yield its nodes, indexed within each tree by ``place``."""
    table = pa.Table.from_batches(batches)
    model_no, target, weight = (
        table[name].to_numpy() for name in ("model_no", "target", "weight")
    )
    model_settings = BoostingSettings(*[field[model_no[:1]] for field in settings])
    train_arrays = (
        np.zeros_like(model_no),
        to_matrix(table["features"]),
        target,
        weight.astype(int),
    )
    for tree_no, nodes in enumerate(
        grow_trees(build_binned_points(*train_arrays, model_settings), model_settings)
    ):
        node_indices = np.arange(len(nodes.model))
        tree_keys = {
            "model_no": nodes.model + model_no[0],
            "tree_no": np.full_like(node_indices, tree_no),
        }
        yield pa.record_batch({**tree_keys, "place": node_indices, **nodes._asdict()})


def _compute_quantile_bins(points: DataFrame, bins: Bins) -> Bins:
    """Populate ``bins`` to match ``Bins.of_one_model``, using a running count of sorted values."""
    exploded_features = posexplode("features").alias("slot", "value")
    values = points.select("model_no", "boosting.max_bins", exploded_features, "weight")
    values = checkpoint(
        values.groupBy(values.columns[:-1]).agg(F.sum("weight").alias("n"))
    )
    by_feature = Groups.sliced(values, "model_no", "slot")
    values = by_feature.with_running_sums(
        values, ["value"], n_so_far=col("n"), rank=lit(1)
    )
    values = by_feature.with_totals(values, n_all=F.sum("n"), n_values=count("*"))

    bin_id = expr("IF(n_values <= max_bins, rank, (n_so_far - n) * max_bins div n_all)")
    edges = (
        values.groupBy("model_no", "slot", bin_id)
        .agg(array(F.min("value"), F.max("value")).alias("edges"))
        .groupBy("model_no", "slot")
        .agg(sort_array(collect_list("edges")))
    )
    for model_no, slot, bin_bounds in edges.collect():
        index = model_no, slot, slice(len(bin_bounds))
        bins.low[index], bins.high[index] = np.transpose(bin_bounds)
    return bins


def _packed(batches: Iterable[pa.RecordBatch], n_features: int, bins: Bins | None):
    """Serialize each block of points to one row holding the raw bytes of its arrays."""
    for batch in _coalesce_batches(batches, _POINTS_PER_BLOCK if bins else 1):
        model, weight, target = (
            batch[c].to_numpy() for c in ("model_no", "weight", "target")
        )
        features = to_matrix(batch["features"], n_features)
        arrays = (
            model,
            bins.numbers(model, features) if bins else features,
            weight,
            target,
        )
        row = {
            "arrays": [a.tobytes() for a in arrays],
            "types": [a.dtype.str for a in arrays],
        }
        yield pa.RecordBatch.from_pylist([row])


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_histograms(histograms: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    histograms = iter(histograms)
    for first in histograms:
        yield reduce(add, histograms, first)


def _select_histogram_candidates(
    histogram: np.ndarray, units: np.ndarray, lot: slice, shortlist: CandidateSelector
):
    return tuple(shortlist(splits_from_histogram(*histogram, units), lot))


def _unpack_block(row) -> tuple[np.ndarray, ...]:
    model, values, weight, target = map(np.frombuffer, row.arrays, row.types)
    return model, values.reshape(len(model), -1), weight, target


def _replay_and_compute(
    arrays: tuple[np.ndarray, ...], moves, compute: Callable[[Block], object]
):
    block = Block(*arrays)
    for update in moves:
        update(block)
    return compute(block)
