"""Fit a recipe as a standard Spark ML pipeline, for applications that don't depend on lapcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapcast.models.recipes import Recipe
from lapcast.session import get_checkpoint_dir


def fit_pipeline(
    train_df: DataFrame, features: Sequence[str], recipe: Recipe
) -> PipelineModel:
    """Fit a single model on the ``target`` and ``weight`` columns. The model adds ``predicted_s``.

    MLlib doesn't shrink its first tree and finds candidate splits by sampling, so predictions
    only approximate those of ``fit_and_score`` and can vary with the partitioning.
    """
    if recipe.signs is not None:
        raise ValueError("MLlib's boosted trees can't be constrained.")
    regressor = GBTRegressor(
        featuresCol="feature_vector",
        labelCol="target",
        weightCol="weight",
        predictionCol="predicted_s",
        maxIter=recipe.n_trees,
        maxDepth=recipe.max_depth,
        # MLlib's gradient is twice the residual.
        stepSize=recipe.learning_rate / 2,
        maxBins=recipe.max_bins,
        seed=recipe.seed,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="feature_vector")
    # MLlib truncates its lineage every few trees, but only if a checkpoint directory is set.
    get_checkpoint_dir(train_df.sparkSession)
    return Pipeline(stages=[assembler, regressor]).fit(
        train_df.where(col("weight") > 0)
    )
