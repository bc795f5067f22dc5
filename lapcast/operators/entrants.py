"""Resolve race entries to drivers and enrich them from manually maintained lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, try_divide, when

from lapcast.functions.numbers import finite_or_null
from lapcast.operators.laps import filter_timed_race_laps
from lapcast.operators.skew import join_lookup, join_shuffled
from lapcast.sources.tables import Tables

RACE_DRIVER_KEYS = ("race_id", "driver")
ENTRY_KEYS = ("entry_id", *RACE_DRIVER_KEYS)

_LAP_PROBE_LIMIT = 1000


def resolve_drivers(qualifying: DataFrame, driver_names: DataFrame) -> DataFrame:
    """Resolve each entry's driver code, falling back to an exact full-name match if it is null."""
    name_key = concat(lit("name "), "driver_name")
    codes = driver_names.select(
        name_key.alias("sought"), col("driver").alias("named_driver")
    )
    # Give entries with nothing to look up a unique join key, so they don't all skew into one task.
    entry_key = concat(lit("entry "), "entry_id")
    join_key = coalesce(when(col("driver").isNull(), name_key), entry_key)
    matched_by = (
        when(col("driver").isNotNull(), "code")
        .when(col("named_driver").isNotNull(), "name")
        .otherwise("none")
    )
    return join_shuffled(
        qualifying.withColumn("sought", join_key), codes, ["sought"]
    ).select(
        "entry_id",
        "race_id",
        coalesce("driver", "named_driver").alias("driver"),
        "driver_name",
        matched_by.alias("matched_by"),
        finite_or_null("quali_s").alias("quali_s"),
    )


def get_resolved_entries(tables: Tables) -> DataFrame:
    """Return all entries with their driver codes resolved."""
    return resolve_drivers(tables.qualifying, tables.driver_names)


def find_unresolved_names(entries: DataFrame) -> DataFrame:
    """Return each unmatched driver name with its entry count and first entry ID."""
    unmatched = entries.where(
        (col("matched_by") == "none") & col("driver_name").isNotNull()
    )
    return unmatched.groupBy("driver_name").agg(
        count("*").alias("n_entries"), F.min("entry_id").alias("first_entry_id")
    )


def nullify_non_finite_attributes(driver_attrs: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the manually maintained estimates with null."""
    double_columns = [name for name, dtype in driver_attrs.dtypes if dtype == "double"]
    return driver_attrs.withColumns(
        {name: finite_or_null(name) for name in double_columns}
    )


def with_attributes(entries: DataFrame, driver_attrs: DataFrame) -> DataFrame:
    """Add the driver's team and manual estimates for the race, or nulls if there is no match."""
    return join_shuffled(
        entries, nullify_non_finite_attributes(driver_attrs), RACE_DRIVER_KEYS
    )


def join_race_columns(df: DataFrame, races: DataFrame, *columns: str) -> DataFrame:
    """Join the given race columns on ``race_id``, dropping rows with no matching race."""
    return join_lookup(df, races.select("race_id", *columns), ["race_id"], "inner")


def score_teams(team_points: DataFrame) -> DataFrame:
    """Normalize each team's points by the maximum for that race; null if the maximum is zero."""
    max_points = team_points.groupBy("race_id").agg(
        F.max("points").alias("leader_points")
    )
    return join_lookup(team_points, max_points, ["race_id"]).select(
        "race_id",
        "team",
        "points",
        try_divide("points", "leader_points").alias("team_score"),
    )


def join_race_laps(entries: DataFrame, laps: DataFrame) -> DataFrame:
    """Join each entry that has a qualifying time to the driver's timed race laps from last year."""
    timed_entries = entries.where(col("quali_s").isNotNull()).select(
        *ENTRY_KEYS, "quali_s"
    )
    race_laps = filter_timed_race_laps(laps).select(
        "lap_id", *RACE_DRIVER_KEYS, "lap_ms"
    )
    return join_shuffled(race_laps, timed_entries, RACE_DRIVER_KEYS, "inner")


def has_matching_laps(entries: DataFrame, laps: DataFrame) -> bool:
    """Check if ``join_race_laps`` has rows, scanning all laps only if the first few don't match."""
    lap_keys = filter_timed_race_laps(laps).select(*RACE_DRIVER_KEYS)
    entry_keys = entries.where(col("quali_s").isNotNull()).select(*RACE_DRIVER_KEYS)
    return any(
        not entry_keys.join(
            probe_keys.distinct(), list(RACE_DRIVER_KEYS), "left_semi"
        ).isEmpty()
        for probe_keys in (lap_keys.limit(_LAP_PROBE_LIMIT), lap_keys)
    )
