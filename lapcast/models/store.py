"""Persist fitted per-race models as tables, and score rows using only those tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lapcast.models.entrant_models import Prediction
from lapcast.models.packing import NODES_TYPE, unpack_nodes
from lapcast.models.trees import LEAF, find_leaves
from lapcast.operators.entrants import ENTRY_KEYS
from lapcast.operators.features import FEATURES
from lapcast.operators.skew import join_broadcast_if_small, make_race_filter
from lapcast.session import checkpoint, freeing_shuffles, get_max_model_rows
from lapcast.sources.race_table import RaceTable

NODES_PER_BATCH = 50_000_000

_MODEL_KEY = ["model", "race_id"]
# Every batch scans the store, so the batch count must not grow with the store's size.
_MAX_BATCHES = 8
# Number of (row, tree) pairs traversed at once, which bounds a task's working memory.
_TRAVERSALS_PER_STEP = 250_000
_UNPACK_BATCH_SIZE = 64


class ModelStore:
    """Stores fitted models, keyed by job name (``model``) and ``race_id``.

    The ``models`` table holds each model's ordered ``feature_names``, their ``fill_values`` and
    its ``packed`` trees. The ``entrants`` table holds the entries it ranked, with their imputed
    features, so what-if scoring doesn't need lap data.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path

    def save(
        self,
        prediction: Prediction,
        job_names: Sequence[str],
        races: DataFrame | None = None,
    ) -> None:
        """Save models that were fitted with ``keep_nodes``.

        Overwrites the named jobs' models for the given ``races``, or for all races by default.
        """
        model = col("recipe").alias("model")
        model_columns = ("race_id", "feature_names", "fill_values", "trees.*")
        models = prediction.models.select(model, *model_columns)
        feature_map = map_from_arrays("feature_names", "features").alias("features")
        entrants = prediction.entrants.select(model, *ENTRY_KEYS, feature_map)
        stale_keys = entrants.select(_MODEL_KEY)
        if races is not None:
            stale_keys = races.select(
                explode(lit(list(job_names))).alias("model"), "race_id"
            )
        elif self._table("models").exists():
            stale_keys = stale_keys.union(
                self.models().where(col("model").isin(*job_names)).select(_MODEL_KEY)
            )
        stale_keys = checkpoint(stale_keys.distinct())
        self._table("models").replace(stale_keys, models)
        self._table("entrants").replace(stale_keys, entrants)

    def has(self, job_name: str) -> bool:
        """Return whether both the job's models and its entrants have been saved."""
        tables = map(self._table, ("models", "entrants"))
        is_job = col("model") == job_name
        return all(
            table.exists() and not table.read().where(is_job).isEmpty()
            for table in tables
        )

    def models(self) -> DataFrame:
        """Return one row per stored model."""
        return self._table("models").read()

    def features_of(self, job_name: str) -> list[str]:
        """Return the features used by any of the job's models."""
        return _collect_feature_names(self.models().where(col("model") == job_name))

    def entrants(self) -> DataFrame:
        """Return each model's entries with one column per feature; unused features are null."""
        feature_columns = [col("features")[name].alias(name) for name in FEATURES]
        return (
            self._table("entrants")
            .read()
            .select("model", *ENTRY_KEYS, *feature_columns)
        )

    def trees(self, job_name: str) -> DataFrame:
        """Return one row per tree node of the job's models.

        Node k has the children 2k, for values up to its threshold, and 2k + 1. A prediction is the
        sum of ``leaf_s`` over the leaves that a row reaches, one in each tree.
        """
        nodes = (
            self.models()
            .where(col("model") == job_name)
            .select("race_id", "feature_names", "packed")
            .mapInArrow(
                _unpack_models,
                f"race_id long, feature_names array<string>, nodes {NODES_TYPE}",
            )
            .select("race_id", "feature_names", inline("nodes"))
        )
        is_leaf = col("slot") == LEAF
        return nodes.select(
            "race_id",
            col("tree_no").cast("int"),
            "node_no",
            get("feature_names", col("slot").cast("int")).alias("feature"),
            when(~is_leaf, col("threshold")).alias("threshold"),
            when(is_leaf, col("step_s")).alias("leaf_s"),
            "n_rows",
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``has_model`` and ``predicted_s`` to rows of ``model``, ``race_id`` and features.

        Nulls are imputed with the saved fill values. The prediction is null if there is no model,
        or if a missing feature has no fill value.
        """
        rows = checkpoint(rows.withColumn("race_id", col("race_id").cast("bigint")))
        # Races with many rows are salted into slices, each with its own copy of the model.
        n_slices = ceil(count("*") / get_max_model_rows(self._spark)).alias("n_slices")
        slice_counts = checkpoint(rows.groupBy(_MODEL_KEY).agg(n_slices))
        metadata = checkpoint(
            self.models().drop("packed").join(slice_counts, _MODEL_KEY)
        )
        if missing := [
            name
            for name in _collect_feature_names(metadata)
            if name not in rows.columns
        ]:
            raise ValueError(f"The saved models also need {missing}.")

        job_names, n_nodes = metadata.agg(
            collect_set("model"), F.sum("n_nodes")
        ).first()
        models = self.models().where(col("model").isin(job_names))
        skewed_keys = checkpoint(slice_counts.where(col("n_slices") > 1))
        n_batches = min(math.ceil((n_nodes or 0) / NODES_PER_BATCH), _MAX_BATCHES)
        if n_batches <= 1:
            return _score_rows(
                rows, make_race_filter(slice_counts)(models), skewed_keys
            )

        # Trees are far larger than the rows, so keep only one batch in shuffle files at a time.
        batch_id = pmod(xxhash64("race_id"), lit(n_batches))
        results = []
        with freeing_shuffles(self._spark):
            for i in range(n_batches):
                batch_rows, batch_models = rows.where(batch_id == i), models.where(
                    batch_id == i
                )
                results.append(
                    checkpoint(_score_rows(batch_rows, batch_models, skewed_keys))
                )
        return reduce(DataFrame.unionByName, results)

    def _table(self, name: str) -> RaceTable:
        return RaceTable(self._spark, f"{self._folder}/{name}", bulky=name == "models")


def scoring_status() -> Column:
    """Return each row's status after ``ModelStore.score``. Only a missing time has no fill value."""
    failure = when(~col("has_model"), "no_model").when(
        col("predicted_s").isNull(), "no_time"
    )
    return failure.otherwise("scored").alias("status")


def _collect_feature_names(models: DataFrame) -> list[str]:
    return sorted(
        row[0] for row in models.select(explode("feature_names")).distinct().collect()
    )


def _unpack_models(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _UNPACK_BATCH_SIZE):
            *key_columns, packed = batch.slice(start, _UNPACK_BATCH_SIZE).columns
            nodes = [unpack_nodes(blob) for blob in packed.to_pylist()]
            offsets = np.cumsum([0, *map(len, nodes)])
            node_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(nodes))
            yield pa.record_batch(
                [*key_columns, node_lists], [*batch.schema.names[:-1], "nodes"]
            )


def _score_rows(
    rows: DataFrame, models: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Cogroup rows with their models in one shuffle and score them, salting ``skewed_keys``."""
    n_slices = coalesce("n_slices", lit(1))
    all_salts = explode(sequence(lit(0), n_slices - 1))
    replicas = join_broadcast_if_small(models, skewed_keys, _MODEL_KEY).withColumn(
        "slice", all_salts
    )
    salt = pmod(xxhash64(*rows.columns), n_slices).alias("slice")
    salted = join_broadcast_if_small(rows, skewed_keys, _MODEL_KEY).select(
        *rows.columns, salt
    )
    score_columns = {"has_model": lit(True), "predicted_s": lit(None).cast("double")}
    cogrouped = salted.groupBy(*_MODEL_KEY, "slice").cogroup(
        replicas.groupBy(*_MODEL_KEY, "slice")
    )
    return cogrouped.applyInArrow(
        _score_slice, salted.withColumns(score_columns).schema
    ).drop("slice")


def _score_slice(rows: pa.Table, model: pa.Table) -> pa.Table:
    predictions = np.full(len(rows), np.nan)
    if len(rows) and len(model):
        fill_values = zip(
            model["feature_names"][0].as_py(), model["fill_values"][0].values
        )
        imputed = [
            rows[name].cast(pa.float64()).fill_null(value)
            for name, value in fill_values
        ]
        features = np.column_stack([column.to_numpy() for column in imputed])
        scorable = np.flatnonzero(~np.isnan(features).any(axis=1))
        nodes = unpack_nodes(model["packed"][0].as_py())
        predictions[scorable] = _sum_leaf_values(nodes, features[scorable])
    rows = rows.append_column("has_model", pa.repeat(len(model) > 0, len(rows)))
    return rows.append_column("predicted_s", pa.array(predictions, from_pandas=True))


def _sum_leaf_values(nodes: pa.StructArray, features: np.ndarray) -> np.ndarray:
    order = np.lexsort(
        [nodes.field(name).to_numpy() for name in ("node_no", "tree_no")]
    )
    node_no, slot, threshold, step_s = (
        nodes.field(name).to_numpy()[order]
        for name in ("node_no", "slot", "threshold", "step_s")
    )
    # In this order, a node's left child follows all roots so far and all children of earlier nodes.
    is_internal = slot != LEAF
    index = np.arange(len(nodes))
    left = np.where(
        is_internal, (node_no == 1).cumsum() + 2 * (is_internal.cumsum() - 1), index
    )
    tree_arrays = (slot, threshold, left, left + is_internal)
    roots = index[node_no == 1][:, None]
    n_chunks = len(features) * len(roots) // _TRAVERSALS_PER_STEP + 1
    chunks = np.array_split(np.arange(len(features)), n_chunks)
    leaves_by_chunk = (
        find_leaves(*tree_arrays, roots, chunk, features) for chunk in chunks
    )
    return np.concatenate([step_s[leaves].cumsum(0)[-1] for leaves in leaves_by_chunk])
