"""On-demand predictions with a recipe and rain threshold specified per race."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lapcast.errors import DuplicateKeyError
from lapcast.functions.forecast import WET_RAIN_PROB_THRESHOLD
from lapcast.models.entrant_models import errors_by_race, predict, prepare_features
from lapcast.models.lap_models import predict_lap_times
from lapcast.models.recipes import ENTRANT_RECIPES, FROM_LAPS, RECIPES
from lapcast.operators.entrants import ENTRY_KEYS
from lapcast.operators.features import build_entry_features
from lapcast.operators.skew import make_race_filter
from lapcast.plans.predictions import (
    EXTRA_OUTPUTS,
    EXTRA_OUTPUTS_BY_RECIPE,
    build_extra_output,
)
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources.race_table import RaceTable, publish
from lapcast.sources.tables import Tables

_PASSTHROUGH_COLUMNS = ("run_no", "requested", "rain_threshold", "wet_quali_s")
_RANKING_COLUMNS = (
    *ENTRY_KEYS,
    "run_no",
    "recipe",
    *_PASSTHROUGH_COLUMNS[2:],
    "predicted_s",
    "position",
    "mae_s",
)


class RaceRequest(NamedTuple):
    """A prediction request: the race, the recipe's job name and the wet-race rain threshold."""

    race_id: int
    recipe: str
    rain_threshold: float = WET_RAIN_PROB_THRESHOLD

    @classmethod
    def parse(cls, text: str) -> RaceRequest:
        """Parse ``race:recipe`` or ``race:recipe:threshold``, such as ``17:predict_monotone``."""
        race_id, recipe, *threshold = text.split(":")
        return cls(int(race_id), recipe, *map(float, threshold))


def predict_requested_races(
    spark: SparkSession,
    data_dir: str,
    race_requests: Sequence[RaceRequest] | DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the specified recipe for each requested race, and republish only those races.

    ``race_requests`` is a sequence of ``RaceRequest`` or a DataFrame with the same fields. Existing
    rows for a requested race are replaced in all tables: ``ranking``, ``errors``, the recipe-specific
    outputs, and ``omitted``, which records why a race can't be trained. ``requests`` stores each
    race's latest request with its ``run_no``. Return the full published ranking.
    """
    output_path = resolve_output_dir(spark, output_dir)
    tables = Tables.from_folder(spark, data_dir)
    request_log = RaceTable(spark, f"{output_path}/requests")
    last_run_no = (
        request_log.read().agg(F.max("run_no")).first()[0]
        if request_log.exists()
        else None
    )
    requests = _validate_requests(spark, race_requests).withColumn(
        "run_no", lit((last_run_no or 0) + 1)
    )

    outputs = _run(tables, requests)
    races = requests.select("race_id")
    entry_counts = make_race_filter(races)(tables.qualifying).groupBy("race_id").count()
    reason = when(col("count").isNull(), "no_entries").otherwise("too_little_history")
    untrained_races = requests.join(outputs["errors"], "race_id", "left_anti")
    omitted_races = (
        untrained_races.join(entry_counts, "race_id", "left")
        .withColumn("reason", reason)
        .drop("count")
    )
    publish(output_path, {**outputs, "omitted": omitted_races}, races)
    request_log.replace(races, requests)
    return RaceTable(spark, f"{output_path}/ranking").read()


def _validate_requests(
    spark: SparkSession, requests: Sequence[RaceRequest] | DataFrame
) -> DataFrame:
    if not isinstance(requests, DataFrame):
        rows = [
            (race_id, recipe, float(threshold))
            for race_id, recipe, threshold in requests
        ]
        requests = spark.createDataFrame(
            rows, "race_id long, recipe string, rain_threshold double"
        )
    requested_threshold = (
        "rain_threshold" if "rain_threshold" in requests.columns else lit(None)
    )
    threshold = coalesce(requested_threshold, lit(WET_RAIN_PROB_THRESHOLD)).alias(
        "rain_threshold"
    )
    requests = requests.select(col("race_id").cast("bigint"), "recipe", threshold)
    requests = checkpoint(requests.distinct())

    is_valid = col("race_id").isNotNull() & col("recipe").isin(*RECIPES).eqNullSafe(
        True
    )
    if invalid := requests.where(~is_valid).first():
        raise ValueError(
            f"{invalid} needs a race and one of the recipes {list(RECIPES)}."
        )
    if duplicate := requests.groupBy("race_id").count().where("count > 1").first():
        raise DuplicateKeyError(f"Race {duplicate.race_id} has requests that differ.")
    return requests


def _run(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """Build all output tables for the requested races, fitting only each race's requested recipe."""
    requests = requests.withColumnRenamed("recipe", "requested")
    is_lap_recipe = col("requested") == FROM_LAPS.name
    lap_tables, entrant_tables = (
        tables.narrowed(make_race_filter(requests.where(condition)))
        for condition in (is_lap_recipe, ~is_lap_recipe)
    )
    entries = build_entry_features(lap_tables, _PASSTHROUGH_COLUMNS, requests).select(
        *ENTRY_KEYS, "quali_s", *_PASSTHROUGH_COLUMNS
    )
    lap_ranking = predict_lap_times(entries, lap_tables.laps).ranking

    passthrough_columns = [
        *_PASSTHROUGH_COLUMNS,
        *(
            column
            for required_columns in EXTRA_OUTPUTS.values()
            for column in required_columns
        ),
    ]
    prepared = prepare_features(
        entrant_tables, ENTRANT_RECIPES, passthrough_columns, requests
    )
    prediction = predict(
        replace(prepared, rows=prepared.rows.where("recipe = requested"))
    )
    entrant_ranking = checkpoint(prediction.ranking)

    columns = (*_RANKING_COLUMNS, "n_train", "n_test")
    ranking = entrant_ranking.select(*columns).union(
        checkpoint(lap_ranking.select(*columns))
    )
    outputs = {
        "ranking": ranking.select(*_RANKING_COLUMNS),
        "errors": errors_by_race(ranking),
    }
    for output_name in EXTRA_OUTPUTS:
        recipe_names = [
            name
            for name, extra_outputs in EXTRA_OUTPUTS_BY_RECIPE.items()
            if output_name in extra_outputs
        ]
        writes_output = col("requested").isin(recipe_names)
        filtered_prediction = replace(
            prediction,
            ranking=entrant_ranking.where(writes_output),
            models=prediction.models.where(writes_output),
        )
        unimputed_df = prepared.unfilled.join(
            filtered_prediction.models.select("race_id"), "race_id", "left_semi"
        )
        outputs[output_name] = build_extra_output(
            output_name, filtered_prediction, unimputed_df
        )
    return outputs
