"""Per-race models of each entrant's mean lap time: features, holdout, fitting, ranking and error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from lapcast.functions.forecast import WET_RAIN_PROB_THRESHOLD
from lapcast.functions.numbers import array_sum, to_decimal
from lapcast.models.boosting import fit_and_score
from lapcast.models.recipes import Recipe
from lapcast.operators.entrants import ENTRY_KEYS
from lapcast.operators.features import (
    build_feature_table,
    impute_features,
    pack_features,
)
from lapcast.operators.results import PODIUM_PLACES
from lapcast.operators.skew import Groups
from lapcast.operators.splits import with_holdout
from lapcast.session import checkpoint
from lapcast.sources.tables import Tables


@dataclass(frozen=True)
class PreparedFeatures:
    """Model input for a set of recipes.

    ``unfilled`` has one row per entry and session type, before imputation. ``rows`` has one per
    recipe and entry that the recipe ranks, with the imputed ``features`` and the recipe's settings.
    """

    unfilled: DataFrame
    rows: DataFrame
    by_race: Groups
    recipes: Sequence[Recipe]


@dataclass(frozen=True)
class Prediction:
    """The ranked rows and the fitted models of the races that had enough rows to train.

    ``entrants`` has the same rows unranked, with their features. Reading it never triggers a fit.
    """

    ranking: DataFrame | None
    models: DataFrame
    entrants: DataFrame
    n_models: int


def prepare_features(
    tables: Tables,
    recipes: Sequence[Recipe],
    passthrough_cols: Sequence[str] = (),
    rain_threshold: float | DataFrame = WET_RAIN_PROB_THRESHOLD,
) -> PreparedFeatures:
    """Build the feature rows for all recipes in a single pass over the laps.

    ``quali_s`` and ``passthrough_cols`` are retained without imputation.
    """
    passthrough_cols = list(dict.fromkeys(["quali_s", *passthrough_cols]))
    required_cols = dict.fromkeys(
        [*passthrough_cols, *(name for recipe in recipes for name in recipe.features)]
    )
    session_types = sorted({recipe.session_type for recipe in recipes})
    columns = ["session_type", *required_cols]
    raw_df = checkpoint(
        build_feature_table(tables, columns, session_types, rain_threshold)
    )
    by_race = Groups.measure(raw_df, "race_id")

    recipe_cols = inline(array(*[_build_recipe_struct(recipe) for recipe in recipes]))
    df = raw_df.select(*ENTRY_KEYS, *passthrough_cols, "label_s", recipe_cols).where(
        "is_ranked"
    )
    feature_counts = [
        len(recipe.features) for recipe in recipes if recipe.fill_rule == "median"
    ]
    use_median = col("by_median") if feature_counts else False
    df = impute_features(
        df, by_race.within("recipe"), max(feature_counts, default=0), use_median
    )
    return PreparedFeatures(
        raw_df, df.drop("is_ranked", "by_median", "raw"), by_race, recipes
    )


def with_train_test_split(df: DataFrame, groups: Groups) -> DataFrame:
    """Split each group by its ``test_percent`` and ``seed``, and add the role, target and weight."""
    percent = col("test_percent")
    seed = col("seed")
    is_labelled = col("label_s").isNotNull()
    df = with_holdout(df, groups, percent, seed, ["entry_id"], is_labelled)
    role = (
        when(~is_labelled, "unlabelled").when(col("is_test"), "test").otherwise("train")
    )
    return with_target_and_weight(
        df.withColumn("role", role), col("role") == "train"
    ).drop("is_test")


def with_target_and_weight(df: DataFrame, is_train: Column) -> DataFrame:
    """Set ``target`` to the label, and ``weight`` to 1 for training rows and 0 for the rest."""
    weight = when(is_train, 1).otherwise(0).cast("bigint")
    return df.withColumns({"target": col("label_s"), "weight": weight})


def filter_trainable_groups(df: DataFrame) -> DataFrame:
    """Keep the groups that have at least one training row after the holdout split."""
    return df.where(col("n_train") > 0)


def fit_and_rank(
    df: DataFrame, groups: Groups, keep_nodes: bool = False, read_once: bool = False
) -> Prediction:
    """Fit one model per group on rows that already have a ``role``, then rank and evaluate them.

    ``keep_nodes`` keeps the trees for a ``ModelStore``. With ``read_once`` nothing is ranked, and
    the models are fitted lazily on read, so that their trees are written directly to the store.
    """
    df = filter_trainable_groups(df)
    fit = fit_and_score(df, groups.keys, pack_trees=keep_nodes, read_once=read_once)
    if read_once:
        return Prediction(None, fit.models, df, fit.n_models)
    ranking = groups.apply(fit.scored, _rank_and_evaluate, cheap_to_reread=True)
    return Prediction(ranking, fit.models, fit.scored, fit.n_models)


def predict(
    prepared: PreparedFeatures, keep_nodes: bool = False, read_once: bool = False
) -> Prediction:
    """Run the prepared recipes on every race."""
    groups = prepared.by_race.within("recipe")
    fit = fit_and_rank(
        with_train_test_split(prepared.rows, groups), groups, keep_nodes, read_once
    )
    output_dfs = (
        None if df is None else with_feature_names(df, prepared.recipes)
        for df in (fit.ranking, fit.models, fit.entrants)
    )
    return Prediction(*output_dfs, fit.n_models)


def with_feature_names(df: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """Add the ``feature_names`` of each row's ``recipe``."""
    name_exprs = [
        when(col("recipe") == recipe.name, lit(list(recipe.features)))
        for recipe in recipes
    ]
    return df.withColumn("feature_names", coalesce(*name_exprs))


def rank_predictions(scored: DataFrame, groups: Groups) -> DataFrame:
    """Add each row's ``position`` in its group, ordered by prediction, ``tie_break`` and entry."""
    sort_cols = [asc_nulls_last("predicted_s"), "entry_id"]
    if "tie_break" in scored.columns:
        sort_cols.insert(1, asc_nulls_last("tie_break"))
    return groups.with_position(scored, sort_cols)


def rank_non_null_predictions(df: DataFrame, groups: Groups) -> DataFrame:
    """Rank like ``rank_predictions``, but leave ``position`` null where the prediction is null."""
    position = when(col("predicted_s").isNotNull(), col("position"))
    return rank_predictions(df, groups).withColumn("position", position)


def residual() -> Column:
    """Return the label minus the prediction: negative if the entrant was faster than predicted."""
    return col("label_s") - col("predicted_s")


def with_mae(
    scored: DataFrame, groups: Groups, output_col: str, condition: Column | bool = True
) -> DataFrame:
    """Add each group's mean absolute error over the rows that match ``condition``."""
    abs_error = when(lit(condition), to_decimal(F.abs(residual())))
    mae_df = groups.with_totals(scored, **{output_col: avg(abs_error)})
    return mae_df.withColumn(output_col, col(output_col).cast("double"))


def errors_by_race(ranking: DataFrame) -> DataFrame:
    """Return each race's train and test counts and its holdout error."""
    return ranking.select("race_id", "n_train", "n_test", "mae_s").distinct()


def get_podiums(ranking: DataFrame) -> DataFrame:
    """Return the top three of each race, with the field size and the gap to the winner."""
    place = struct("position", "entry_id", "driver", "predicted_s")
    by_race = ranking.groupBy("race_id").agg(
        count("*").alias("n_ranked"),
        F.min("predicted_s").alias("winner_s"),
        collect_list(when(col("position") <= PODIUM_PLACES, place)).alias("places"),
    )
    gap = (col("predicted_s") - col("winner_s")).alias("gap_s")
    return by_race.select("*", inline("places")).select(
        "race_id", "position", "n_ranked", "entry_id", "driver", "predicted_s", gap
    )


def importances(models: DataFrame) -> DataFrame:
    """Compute each feature's share of its model's split gain; all 0 for a model without splits.

    Unconstrained models use total gain; models with monotone constraints use mean gain per split.
    """
    is_unconstrained = size("boosting.signs") == 0
    mean_gains = zip_with(
        "gains", "n_splits", lambda gain, n: gain / greatest(n, lit(1))
    )
    weighted_df = models.withColumn(
        "weights", when(is_unconstrained, col("gains")).otherwise(mean_gains)
    )
    importance = try_divide(get("weights", "slot"), array_sum("weights"))
    return weighted_df.select(
        "*", posexplode("feature_names").alias("slot", "feature")
    ).select(
        "race_id",
        "feature",
        (col("slot") + 1).alias("feature_no"),
        when(is_unconstrained, "total_gain").otherwise("mean_gain").alias("measure"),
        get("n_splits", "slot").alias("n_splits"),
        coalesce(importance, lit(0.0)).alias("importance"),
    )


def _rank_and_evaluate(scored: DataFrame, groups: Groups) -> DataFrame:
    return with_mae(
        rank_predictions(scored, groups), groups, "mae_s", col("role") == "test"
    )


def _build_recipe_struct(recipe: Recipe) -> Column:
    is_ranked = col("session_type") == recipe.session_type
    if recipe.history_only:
        is_ranked &= col("label_s").isNotNull()
    return struct(
        lit(recipe.name).alias("recipe"),
        is_ranked.alias("is_ranked"),
        pack_features(recipe.features).alias("raw"),
        lit(recipe.fill_rule == "median").alias("by_median"),
        when(lit(recipe.ties_by_qualifying), col("quali_s")).alias("tie_break"),
        lit(recipe.test_percent).alias("test_percent"),
        lit(recipe.seed).alias("seed"),
        recipe.boosting().alias("boosting"),
    )
