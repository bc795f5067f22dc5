"""The nine prediction jobs, each of which runs one fixed recipe on all races or a subset.

Every job returns its ranking and replaces these tables in its output directory: ``ranking``,
``errors`` (holdout error per race) and ``skipped_races`` (races with too little training data).
The ``options`` are passed to ``run_recipe``: ``race_ids``, ``rain_threshold`` and ``models_dir``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lapcast.errors import NothingToTrainError
from lapcast.functions.forecast import WET_RAIN_PROB_THRESHOLD
from lapcast.functions.numbers import decimal_mean
from lapcast.models import entrant_models, lap_models, recipes
from lapcast.models.entrant_models import Prediction, errors_by_race, residual
from lapcast.models.recipes import Recipe
from lapcast.models.store import ModelStore
from lapcast.operators.entrants import (
    ENTRY_KEYS,
    RACE_DRIVER_KEYS,
    get_resolved_entries,
)
from lapcast.operators.features import unpack_features
from lapcast.operators.statistics import compute_correlation_matrix
from lapcast.plans.entries import CORRELATION_COLUMNS, CORRELATION_FEATURES
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources.race_table import RaceTable, publish
from lapcast.sources.reports import warn_about
from lapcast.sources.tables import Tables, matches_race_ids

# Optional output tables, mapped to the unimputed columns that each requires.
EXTRA_OUTPUTS = {
    "podium": (),
    "importances": (),
    "residuals": (),
    "pace_effect": ("clean_air_s",),
    "team_effect": ("team_score", "wet_quali_sq"),
    "correlations": CORRELATION_FEATURES,
}
# The optional tables that each recipe writes by default.
EXTRA_OUTPUTS_BY_RECIPE = {
    recipes.WITH_SEASON_POINTS.name: ("importances",),
    recipes.WITH_TEAM_FORM.name: (
        "residuals",
        "importances",
        "team_effect",
        "correlations",
    ),
    recipes.WITH_CLEAN_AIR.name: ("pace_effect",),
    recipes.FROM_QUALIFYING_LAPS.name: ("podium", "importances", "pace_effect"),
    recipes.WITH_POSITION_CHANGE.name: ("podium", "importances", "pace_effect"),
    recipes.MONOTONE.name: ("podium", "importances"),
}
_LAP_STATS_COLUMNS = ("n_laps", "n_train", "n_test", "n_train_laps", "train_mean_s")
_PREDICTION_COLUMNS = ("predicted_s", "position", "mae_s")


def predict_from_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order from qualifying time alone, trained on last year's individual laps."""
    return run_recipe(
        Tables.from_folder(spark, data_dir), recipes.FROM_LAPS, output_dir, **options
    )


def predict_with_sectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order from qualifying and mean sector times, including new drivers."""
    tables = Tables.from_folder(spark, data_dir)
    return run_recipe(tables, recipes.WITH_SECTORS, output_dir, **options)


def predict_with_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order from qualifying, sectors, wet-weather skill and the forecast."""
    tables = Tables.from_folder(spark, data_dir)
    return run_recipe(tables, recipes.WITH_WEATHER, output_dir, **options)


def predict_with_season_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order from qualifying, sectors, weather and championship points."""
    tables = Tables.from_folder(spark, data_dir)
    return run_recipe(tables, recipes.WITH_SEASON_POINTS, output_dir, **options)


def predict_with_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order from rain-adjusted qualifying, team strength and season form."""
    tables = Tables.from_folder(spark, data_dir)
    return run_recipe(tables, recipes.WITH_TEAM_FORM, output_dir, **options)


def predict_with_clean_air(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order from squared qualifying, weather, team and clean-air pace."""
    tables = Tables.from_folder(spark, data_dir)
    return run_recipe(tables, recipes.WITH_CLEAN_AIR, output_dir, **options)


def predict_from_qualifying_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order, training on last year's qualifying laps instead of race laps."""
    tables = Tables.from_folder(spark, data_dir)
    return run_recipe(tables, recipes.FROM_QUALIFYING_LAPS, output_dir, **options)


def predict_with_position_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict the order of labelled entries, adding their typical position change as a feature."""
    tables = Tables.from_folder(spark, data_dir)
    return run_recipe(tables, recipes.WITH_POSITION_CHANGE, output_dir, **options)


def predict_monotone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict each race's order using trees with monotonic constraints on time, team and pace."""
    return run_recipe(
        Tables.from_folder(spark, data_dir), recipes.MONOTONE, output_dir, **options
    )


def run_recipe(
    tables: Tables,
    recipe: Recipe,
    output_dir: str | None = None,
    extra_outputs: Collection[str] | None = None,
    race_ids: Sequence[int] | None = None,
    rain_threshold: float = WET_RAIN_PROB_THRESHOLD,
    models_dir: str | None = None,
) -> DataFrame:
    """Run a recipe and publish its results, plus the named ``EXTRA_OUTPUTS`` or its default ones.

    With ``race_ids``, only those races are read, fitted and replaced. A race is wet if its rain
    probability is at least ``rain_threshold``. ``models_dir`` is the ``ModelStore`` path to save to.

    Raise ``NothingToTrainError`` if no race can be trained. Published rows for ``race_ids`` are
    deleted before raising; a run over all races leaves the tables unchanged.
    """
    tables = tables.of_races(race_ids)
    save_models = models_dir is not None
    extra_outputs = (
        EXTRA_OUTPUTS_BY_RECIPE.get(recipe.name, ())
        if extra_outputs is None
        else extra_outputs
    )
    if recipe.name == recipes.FROM_LAPS.name:
        unimputed_df, output_columns = None, [
            "driver_name",
            "quali_s",
            *_LAP_STATS_COLUMNS,
            *_PREDICTION_COLUMNS,
        ]
        prediction = lap_models.predict_lap_times(
            get_resolved_entries(tables), tables.laps, recipe, save_models
        )
    else:
        passthrough_columns = [
            column
            for output_name in extra_outputs
            for column in EXTRA_OUTPUTS[output_name]
        ]
        prepared = entrant_models.prepare_features(
            tables, [recipe], passthrough_columns, rain_threshold
        )
        unimputed_df, prediction = prepared.unfilled, entrant_models.predict(
            prepared, save_models
        )
        output_columns = [
            *unpack_features(recipe.features),
            "label_s",
            "role",
            *_PREDICTION_COLUMNS,
        ]
        output_columns += (
            [residual().alias("residual_s")] if "residuals" in extra_outputs else []
        )

    spark = prediction.ranking.sparkSession
    output_path = resolve_output_dir(spark, output_dir)
    if prediction.n_models or race_ids is not None:
        prediction = replace(prediction, ranking=checkpoint(prediction.ranking))
        outputs = {
            output_name: build_extra_output(output_name, prediction, unimputed_df)
            for output_name in extra_outputs
        }
        races = None if race_ids is None else _listed(spark, race_ids)
        outputs["ranking"] = prediction.ranking.select(*ENTRY_KEYS, *output_columns)
        _publish(output_path, tables, prediction, outputs, races)
        if save_models:
            ModelStore(spark, models_dir).save(prediction, [recipe.name], races)
    if not prediction.n_models:
        raise NothingToTrainError(
            f"{recipe.name}: no race has enough matching history for both a train and a test set."
        )
    return (
        RaceTable(spark, f"{output_path}/ranking")
        .read()
        .where(matches_race_ids(race_ids))
    )


def build_extra_output(
    name: str, prediction: Prediction, unimputed_df: DataFrame | None
) -> DataFrame:
    """Build the ``EXTRA_OUTPUTS`` table with the given name."""
    if name == "podium":
        return entrant_models.get_podiums(prediction.ranking)
    if name == "importances":
        return entrant_models.importances(prediction.models)
    if name == "residuals":
        return prediction.ranking.groupBy(*RACE_DRIVER_KEYS).agg(
            decimal_mean(residual()).alias("residual_s")
        )
    if name == "correlations":
        return compute_correlation_matrix(unimputed_df, "race_id", CORRELATION_COLUMNS)
    return prediction.ranking.select(*ENTRY_KEYS, *EXTRA_OUTPUTS[name], "predicted_s")


def _listed(spark: SparkSession, race_ids: Sequence[int]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"race_id": pa.array(set(race_ids), pa.int64())})
    )


def _publish(
    output_path: str,
    tables: Tables,
    prediction: Prediction,
    outputs: dict,
    races: DataFrame | None,
) -> None:
    errors = errors_by_race(prediction.ranking)
    entry_counts = tables.qualifying.groupBy("race_id").agg(
        count("*").alias("n_entries")
    )
    if races is not None:
        entry_counts = races.join(entry_counts, "race_id", "left").fillna(
            {"n_entries": 0}
        )
    skipped_races = entry_counts.join(errors, "race_id", "left_anti")
    publish(
        output_path,
        {**outputs, "errors": errors, "skipped_races": skipped_races},
        races,
    )

    report_path = f"{output_path}/skipped_races"
    n_skipped = RaceTable(errors.sparkSession, report_path).read().count()
    warn_about(n_skipped, "Races too small to train", report_path)
