"""Fit one gradient-boosted model per key and score that key's rows in a single operator.

Rows are first counted per model. Models within the row limit are shuffled to tasks that fit and
score hundreds at a time. A race's trees are far larger than its rows, so tasks return them only on
request. Models over the limit use distributed training and scoring.
Both paths produce the same model, because split candidates are determined by its settings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapcast.models.in_task import FitOptions, fit_partition
from lapcast.models.on_cluster import fit_on_cluster
from lapcast.models.packing import NODES_TYPE
from lapcast.models.points import MAX_HISTOGRAM_CELLS
from lapcast.operators.skew import Groups, join_broadcast_if_small
from lapcast.session import checkpoint, get_max_model_rows

FIT_COLUMNS = ("features", "target", "weight", "boosting")
MONOTONE_LEAF_PENALTY = 1.0
DEFAULT_MAX_BINS = 1024

_ROWS_PER_TASK = 100_000
_MAX_TASKS = 200_000
_SCORE_FIELDS = "predicted_s double, staged_s array<double>"
_SUMMARY_FIELD = f"""
    model struct<n_splits: array<bigint>, gains: array<double>, nodes: {NODES_TYPE},
        trees: struct<n_trees: int, n_nodes: int, packed: binary>>"""


def boosting_settings(
    n_trees: Column | int,
    learning_rate: Column | float,
    max_depth: Column | int,
    signs: Column | list[int] | None = None,
    max_bins: int | None = DEFAULT_MAX_BINS,
) -> Column:
    """Build the ``boosting`` hyperparameter column expected by ``fit_and_score``.

    ``signs`` sets a monotonic constraint per feature: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained. Setting it also enables leaf regularization.

    Each feature is split on at most ``max_bins`` equal-weight bins, or between any two values if it
    has at most that many. None allows every split, and requires a single feature and no ``signs``.
    """
    signs = lit(signs).cast("array<int>")
    return struct(
        lit(n_trees).alias("n_trees"),
        lit(learning_rate).cast("double").alias("learning_rate"),
        lit(max_depth).alias("max_depth"),
        lit(max_bins or 0).alias("max_bins"),
        when(signs.isNull(), 0.0).otherwise(MONOTONE_LEAF_PENALTY).alias("penalty"),
        # Spark converts long runs of null arrays to Arrow 20x slower than empty arrays.
        coalesce(signs, array()).alias("signs"),
    )


@dataclass(frozen=True)
class FitResult:
    """The result of ``fit_and_score``.

    ``scored`` is the input plus ``predicted_s`` and ``staged_s``. ``models`` has one input row per
    model, plus its per-feature ``n_splits`` and ``gains``, its ``nodes`` and its ``trees``.
    """

    scored: DataFrame
    models: DataFrame
    n_models: int


def fit_and_score(
    df: DataFrame,
    keys: Sequence[str],
    *,
    stages: Sequence[int] = (),
    keep_nodes: bool = False,
    pack_trees: bool = False,
    read_once: bool = False,
    on_cluster: bool = False,
) -> FitResult:
    """Fit one model per distinct value of the non-null ``keys`` and score all of its rows.

    ``df`` must have ``features`` (an array of non-null doubles), ``target``, ``weight`` and
    ``boosting``. Each row represents ``weight`` observations with mean ``target``. Rows with weight
    0 are scored but not used for training. Every model needs at least one training row.

    ``stages`` lists the tree counts at which ``staged_s`` records a staged prediction. Without
    ``keep_nodes``, only tree 0 is kept. ``on_cluster`` forces distributed training regardless of
    model size, which suits models whose row count grows with the total input.

    ``pack_trees`` stores all nodes in ``trees``, compressed for saving. ``read_once`` skips the
    checkpoint for callers that read only one of the results; every read then refits the models.
    """
    options = FitOptions(tuple(stages), keep_nodes, pack_trees)
    limit = 0 if on_cluster else get_max_model_rows(df.sparkSession)
    needs_bins = expr(
        "boosting.max_bins = 0 AND size(features) + size(boosting.signs) > 1"
    )
    sizes = df.groupBy(*keys).agg(
        count("*").alias("n"), bool_or(needs_bins).alias("unfit")
    )
    n_models, n_rows, max_group_size, has_invalid_settings = sizes.selectExpr(
        "count(*)", "sum(n)", "max(n)", "bool_or(unfit)"
    ).first()
    if has_invalid_settings:
        raise ValueError("A model with several features or with signs needs max_bins.")
    # Set the partition count explicitly, because fitting costs far more per byte than AQE assumes.
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(math.ceil((n_rows or 0) / _ROWS_PER_TASK), cores), _MAX_TASKS
    )
    if not n_models or max_group_size <= limit:
        return FitResult(
            *_fit_small_models(df, keys, n_partitions, options, read_once), n_models
        )

    df = checkpoint(df)
    large_keys = checkpoint(
        df.groupBy(*keys).count().where(col("count") > limit).drop("count")
    )
    batches = _batch_large_models(df, large_keys, n_partitions)
    results = [_fit_large_models(batch, options, on_cluster) for batch in batches]
    if not on_cluster:
        small_df = join_broadcast_if_small(df, large_keys, keys, "left_anti")
        results.append(
            _fit_small_models(small_df, keys, n_partitions, options, read_once)
        )
    scored, models = (reduce(DataFrame.unionByName, dfs) for dfs in zip(*results))
    return FitResult(scored, models, n_models)


def _fit_small_models(
    df: DataFrame,
    keys: Sequence[str],
    n_partitions: int,
    options: FitOptions,
    read_once: bool,
) -> tuple[DataFrame, DataFrame]:
    fit = partial(fit_partition, keys=tuple(keys), options=options)
    # After a window, Spark would optimize away a shuffle on the raw keys and coalesce partitions.
    repartitioned = df.repartition(n_partitions, xxhash64(*keys))
    # Sort similar models together, because a batch is as slow as its model with the most features.
    sorted_df = repartitioned.sortWithinPartitions(size("features"), *reversed(keys))
    fitted = sorted_df.mapInArrow(
        fit, _extend_schema(df, _SCORE_FIELDS, _SUMMARY_FIELD)
    )
    fitted = fitted if read_once else checkpoint(fitted)
    models = fitted.where(col("model").isNotNull()).select(*df.columns, "model.*")
    return fitted.drop("model"), models


def _fit_large_models(
    df: DataFrame, options: FitOptions, force_distributed: bool
) -> tuple[DataFrame, DataFrame]:
    fitted = fit_on_cluster(df, force_distributed)
    input_df = df.drop("model_no")
    schemas = (
        _extend_schema(input_df, _SCORE_FIELDS),
        f"model_no bigint, {_SUMMARY_FIELD}",
    )
    scored, summaries = fitted.results(df, options, *schemas)
    models = df.dropDuplicates(["model_no"]).join(summaries, "model_no")
    return checkpoint(scored), models.select(*input_df.columns, "model.*")


def _batch_large_models(
    df: DataFrame, keys_df: DataFrame, n_partitions: int
) -> Iterator[DataFrame]:
    """Yield the rows of the large models in batches, each with a zero-based ``model_no``."""
    keys = keys_df.columns
    keys_df = keys_df.withColumn("_all", lit(0))
    keys_df = (
        Groups.measure(keys_df, "_all")
        .with_position(keys_df, keys, "model_no")
        .drop("_all")
    )
    df = checkpoint(
        join_broadcast_if_small(df, checkpoint(keys_df), keys, "inner").repartition(
            n_partitions
        )
    )

    # Size each batch so that its root-node histograms fit within MAX_HISTOGRAM_CELLS.
    n_cells = size("features") * greatest("boosting.max_bins", lit(DEFAULT_MAX_BINS))
    n_models, max_cells = df.agg(F.max("model_no"), F.max(n_cells)).first()
    batch_size = max(MAX_HISTOGRAM_CELLS // max_cells, 1)
    for batch_start in range(1, n_models + 1, batch_size):
        renumbered = df.withColumn("model_no", col("model_no") - batch_start)
        yield renumbered.where(col("model_no").between(0, batch_size - 1))


def _extend_schema(df: DataFrame, *ddl_fields: str) -> StructType:
    return StructType(
        df.schema.fields + StructType.fromDDL(", ".join(ddl_fields)).fields
    )
