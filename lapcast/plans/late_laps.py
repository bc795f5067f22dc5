"""Jobs that incrementally update stored results with late-arriving laps.

On its first run in an output directory, each job does an initial load from the on-time laps. Every
run then applies the late laps through ``upsert_late_batch`` or ``refresh_rankings``, which can
also be called for any other batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    lit,
    struct,
    when,
)

from lapcast.models.entrant_models import predict, prepare_features
from lapcast.models.recipes import WITH_SECTORS, Recipe
from lapcast.operators import laps
from lapcast.operators.entrants import ENTRY_KEYS
from lapcast.operators.laps import DURATIONS_MS, SESSION_DRIVER_KEYS
from lapcast.operators.skew import make_race_filter
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources.race_table import RaceTable
from lapcast.sources.tables import Tables

LATENESS_THRESHOLD = timedelta(hours=24)
ON_TIME_BATCH = "on_time"

_TOTAL_COLUMNS = ("n_laps", *DURATIONS_MS)


def merge_late_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving laps into the stored pace profile without a full rebuild."""
    laps_df = Tables.from_folder(spark, data_dir).laps
    is_late = laps.is_late(LATENESS_THRESHOLD)
    profile_table = RaceTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/pace_profile"
    )
    if not profile_table.exists():
        write_profile(profile_table, laps_df.where(~is_late))
    upsert_late_batch(profile_table, laps_df.where(is_late), "late")
    mean_columns = ("mean_lap_s", "sector1_s", "sector2_s", "sector3_s")
    return profile_table.read().select(
        *SESSION_DRIVER_KEYS, "n_laps", "n_late", *mean_columns, "merge_action"
    )


def refresh_changed_races(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the sector recipe for just the races with late laps, and replace their rankings."""
    tables = Tables.from_folder(spark, data_dir)
    is_late = laps.is_late(LATENESS_THRESHOLD)
    ranking_table = RaceTable(spark, f"{resolve_output_dir(spark, output_dir)}/ranking")
    if not ranking_table.exists():
        write_rankings(
            ranking_table, tables.replacing(laps=tables.laps.where(~is_late))
        )
    refresh_rankings(ranking_table, tables, tables.laps.where(is_late))
    return ranking_table.read()


def write_profile(profile_table: RaceTable, on_time_laps: DataFrame) -> None:
    """Write the pace profile, storing sums alongside the means to allow incremental updates."""
    profile_table.overwrite(
        _sum_batch_totals(_aggregate_batch(on_time_laps, ON_TIME_BATCH))
    )


def upsert_late_batch(
    profile_table: RaceTable, late_laps: DataFrame, batch_name: str
) -> None:
    """Upsert a named batch of late laps into the stored profile.

    Each row stores totals per batch, and a batch replaces any earlier one with the same name. The
    upsert is therefore idempotent, and reprocessing a batch that has grown adds only the new laps.
    """
    batch_df = checkpoint(_aggregate_batch(late_laps, batch_name))
    other_batches = F.filter(
        "deliveries", lambda batch: batch["name"] != batch_name
    ).alias("others")
    existing_df = make_race_filter(batch_df)(profile_table.read()).select(
        *SESSION_DRIVER_KEYS, other_batches
    )

    all_batches = concat(coalesce("others", array()), "deliveries").alias("deliveries")
    merged_df = batch_df.join(existing_df, list(SESSION_DRIVER_KEYS), "left").select(
        *SESSION_DRIVER_KEYS, all_batches
    )
    profile_table.replace(
        batch_df.select(*SESSION_DRIVER_KEYS), _sum_batch_totals(merged_df)
    )


def write_rankings(
    ranking_table: RaceTable, tables: Tables, recipe: Recipe = WITH_SECTORS
) -> None:
    """Overwrite the ranking table with the recipe's rankings for all races."""
    ranking_table.overwrite(_rank(tables, recipe, refreshed=False))


def refresh_rankings(
    ranking_table: RaceTable,
    tables: Tables,
    late_laps: DataFrame,
    recipe: Recipe = WITH_SECTORS,
) -> None:
    """Refit the races whose training data the late laps affect, and replace only their rows.

    ``tables.laps`` must already contain all laps, including the late ones.
    """
    is_relevant = laps.is_complete() & (col("session_type") == recipe.session_type)
    affected_races = checkpoint(
        late_laps.where(is_relevant).select("race_id").distinct()
    )
    updated_rankings = _rank(
        tables.narrowed(make_race_filter(affected_races)), recipe, refreshed=True
    )
    ranking_table.replace(affected_races, updated_rankings)


def _aggregate_batch(laps_df: DataFrame, batch_name: str) -> DataFrame:
    batch = struct(lit(batch_name).alias("name"), *_TOTAL_COLUMNS)
    totals_df = laps.aggregate_pace_totals(laps_df)
    return totals_df.select(*SESSION_DRIVER_KEYS, array(batch).alias("deliveries"))


def _sum_batch_totals(df: DataFrame) -> DataFrame:
    def sum_field(batches: Column, field: str) -> Column:
        return aggregate(batches[field], lit(0).cast("bigint"), lambda acc, x: acc + x)

    late_batches = F.filter("deliveries", lambda batch: batch["name"] != ON_TIME_BATCH)
    totals = {field: sum_field(col("deliveries"), field) for field in _TOTAL_COLUMNS}
    merge_action = (
        when(col("n_late") == 0, "unchanged")
        .when(col("n_late") == col("n_laps"), "inserted")
        .otherwise("updated")
    )
    totals_df = df.withColumns({**totals, "n_late": sum_field(late_batches, "n_laps")})
    return (
        laps.with_pace_means(totals_df)
        .withColumn("merge_action", merge_action)
        .drop(*DURATIONS_MS)
    )


def _rank(tables: Tables, recipe: Recipe, refreshed: bool) -> DataFrame:
    return predict(prepare_features(tables, [recipe])).ranking.select(
        *ENTRY_KEYS,
        "label_s",
        lit(refreshed).alias("refreshed"),
        "predicted_s",
        "position",
        "mae_s",
    )
