"""Jobs that derive lookup tables from laps and results, as an alternative to manual upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapcast.models.recipes import WITH_POSITION_CHANGE
from lapcast.operators import pace, results
from lapcast.operators.entrants import RACE_DRIVER_KEYS, get_resolved_entries
from lapcast.plans.predictions import run_recipe
from lapcast.session import checkpoint
from lapcast.sources.tables import Tables


def clean_air_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's race pace over laps ending at least two seconds behind any car ahead."""
    return pace.compute_clean_air_means(Tables.from_folder(spark, data_dir).laps)


def wet_performance_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's wet-weather multiplier from wet and dry races at the same tracks."""
    tables = Tables.from_folder(spark, data_dir)
    return pace.compute_wet_factors(tables.laps, tables.sessions, tables.races)


def season_pace_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's season-to-date mean lap and recent form against the field, per race."""
    tables = Tables.from_folder(spark, data_dir)
    return pace.compute_season_trend(tables.laps, tables.sessions, tables.races)


def recency_weighted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a recency-weighted label from several years at the track.

    This also covers drivers who missed the previous year's race.
    """
    tables = Tables.from_folder(spark, data_dir)
    return pace.compute_recency_weighted_pace(
        get_resolved_entries(tables), tables.laps, tables.races
    )


def track_neutral_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a pace rating per driver and season, independent of the tracks they raced at."""
    tables = Tables.from_folder(spark, data_dir)
    return pace.compute_track_neutral_ratings(tables.laps, tables.races)


def track_position_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many positions each entrant typically loses at the track, from prior seasons only."""
    tables = Tables.from_folder(spark, data_dir)
    return results.compute_position_changes(
        get_resolved_entries(tables), tables.race_results, tables.races
    )


def driver_points_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's championship points and standing before the race."""
    tables = Tables.from_folder(spark, data_dir)
    return results.compute_driver_standings(
        get_resolved_entries(tables), tables.race_results, tables.races
    )


def team_scores_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team standings and scores before each race from the season's earlier results."""
    tables = Tables.from_folder(spark, data_dir)
    return results.compute_team_standings(tables.race_results, tables.races)


def place_gain_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position gain rates per track and grid position, to show where qualifying matters."""
    tables = Tables.from_folder(spark, data_dir)
    return results.compute_gains_by_grid_place(tables.race_results, tables.races)


def predict_with_derived_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the position-change recipe on derived lookups instead of manually entered values.

    Clean-air pace, position change and team points come from the jobs above. Only the
    driver-to-team mapping is still read from ``driver_attrs``.
    """
    tables = Tables.from_folder(spark, data_dir)
    join_keys = list(RACE_DRIVER_KEYS)
    position_changes = results.compute_position_changes(
        get_resolved_entries(tables), tables.race_results, tables.races
    )
    position_changes = (
        position_changes.select(*join_keys, "position_change").dropna().distinct()
    )
    attributes = (
        tables.driver_attrs.select(*join_keys, "team")
        .join(
            pace.compute_clean_air_means(tables.laps).drop("n_laps"), join_keys, "full"
        )
        .join(position_changes, join_keys, "full")
    )
    standings = checkpoint(
        results.compute_team_standings(tables.race_results, tables.races)
    )
    derived_tables = tables.replacing(
        driver_attrs=attributes, team_points=standings.drop("team_score")
    )
    return run_recipe(
        derived_tables, WITH_POSITION_CHANGE, output_dir, ["podium", "importances"]
    )
