"""Data quality checks to run on the input before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from lapcast.operators.entrants import RACE_DRIVER_KEYS
from lapcast.operators.features import unpivot_features
from lapcast.operators.laps import (
    DURATIONS_MS,
    SESSION_KEYS,
    is_complete,
    aggregate_pace_totals,
    filter_race_laps,
)

# Sector times are rounded independently, so their sum may differ from the lap time by this much.
SECTOR_SUM_TOLERANCE_MS = 1


def count_lap_quality_issues(laps: DataFrame) -> DataFrame:
    """Count rows, distinct laps, and distinct laps flagged by each quality check, per session."""
    sector_sum = col("sector1_ms") + col("sector2_ms") + col("sector3_ms")
    checks = {
        "n_no_driver": col("driver").isNull(),
        "n_no_lap_time": col("lap_ms").isNull(),
        "n_no_sector": sector_sum.isNull(),
        "n_complete": is_complete(),
        "n_not_positive": least(*DURATIONS_MS) <= 0,
        "n_sum_mismatch": F.abs(col("lap_ms") - sector_sum) > SECTOR_SUM_TOLERANCE_MS,
    }
    distinct_laps = (
        laps.withColumns(checks).groupBy("lap_id", *SESSION_KEYS, *checks).count()
    )
    return distinct_laps.groupBy(*SESSION_KEYS).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_laps"),
        *[count_if(name).alias(name) for name in checks],
    )


def reconcile_drivers(entries: DataFrame, laps: DataFrame) -> DataFrame:
    """Count entries and complete race laps for each race and driver found in either input.

    Entries with a null driver are grouped into one row per race.
    """
    entry_counts = entries.groupBy(*RACE_DRIVER_KEYS).agg(
        count("*").alias("n_entries"), count("quali_s").alias("n_timed")
    )
    lap_counts = aggregate_pace_totals(filter_race_laps(laps)).select(
        *RACE_DRIVER_KEYS, "n_laps"
    )
    status = (
        when(col("n_laps") == 0, "no_history")
        .when(col("n_entries") == 0, "not_entered")
        .otherwise("matched")
    )
    joined_df = entry_counts.join(lap_counts, list(RACE_DRIVER_KEYS), "full")
    return joined_df.fillna(0, ["n_entries", "n_timed", "n_laps"]).withColumn(
        "status", status
    )


def check_training_readiness(races: DataFrame, reconciled_df: DataFrame) -> DataFrame:
    """Report whether each race has enough training data, or why not, from ``reconcile_drivers`` output."""
    counts = {
        "n_entries": F.sum("n_entries"),
        "n_timed": F.sum("n_timed"),
        "n_history_laps": F.sum("n_laps"),
        "n_labelled": F.sum(when(col("n_laps") > 0, col("n_entries"))),
    }
    race_counts = reconciled_df.groupBy("race_id").agg(
        *[expr.alias(name) for name, expr in counts.items()]
    )
    status = (
        when(col("n_entries") == 0, "no_entries")
        .when(col("n_history_laps") == 0, "no_history")
        .when(col("n_labelled") == 0, "no_overlap")
        .when(col("n_labelled") == 1, "too_few")
        .otherwise("ready")
    )
    all_races = races.select("race_id").join(race_counts, "race_id", "left")
    return all_races.fillna(0, list(counts)).withColumn("status", status)


def count_missing_by_season(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Count entries with a null value and races with only null values, per season and feature."""
    race_counts = df.groupBy("season", "race_id").agg(
        count("*").alias("n_entries"),
        *[count(name).alias(name) for name in feature_names],
    )
    n_missing = F.sum(col("n_entries") - col("value"))
    return (
        unpivot_features(race_counts, ["season", "n_entries"], feature_names)
        .groupBy("season", "feature")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            n_missing.alias("n_missing"),
            (n_missing / F.sum("n_entries")).alias("missing_share"),
            count_if(col("value") == 0).alias("n_races_without"),
        )
    )
