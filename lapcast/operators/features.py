"""Build the features and label for each entrant and impute missing values."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
    zip_with,
)

from lapcast.functions.forecast import WET_RAIN_PROB_THRESHOLD, apply_wet_factor
from lapcast.functions.numbers import square
from lapcast.operators import entrants, laps, weather
from lapcast.operators.entrants import ENTRY_KEYS
from lapcast.operators.skew import Groups, join_lookup, join_shuffled
from lapcast.sources.schemas import RACE
from lapcast.sources.tables import Tables

# All features available for model training.
FEATURES = (
    "quali_s",
    "quali_sq",
    "wet_quali_s",
    "wet_quali_sq",
    "sector1_s",
    "sector2_s",
    "sector3_s",
    "sector_total_s",
    "wet_factor",
    "season_points",
    "season_avg_s",
    "clean_air_s",
    "position_change",
    "team_score",
    "rain_prob",
    "temp_c",
    "won_last_year",
)

# Features derived from last year's laps and from the qualifying time, respectively.
HISTORY_FEATURES = ("sector1_s", "sector2_s", "sector3_s", "sector_total_s")
TIME_FEATURES = ("quali_s", "quali_sq", "wet_quali_s", "wet_quali_sq")

_WET_TIME_FEATURES = {"wet_quali_s", "wet_quali_sq"}
_WEATHER_DEPENDENT_COLUMNS = {"rain_prob", "temp_c", *_WET_TIME_FEATURES}
_ATTRIBUTE_DEPENDENT_COLUMNS = {
    "team",
    "team_score",
    "wet_factor",
    "season_points",
    "season_avg_s",
    "clean_air_s",
    "position_change",
    *_WET_TIME_FEATURES,
}


def build_entry_features(
    tables: Tables,
    columns: Collection[str],
    rain_threshold: float | DataFrame = WET_RAIN_PROB_THRESHOLD,
) -> DataFrame:
    """Return entries with the requested columns, except those derived from last year's laps.

    Lookup tables are read and joined only when a requested column needs them. A race is wet if its
    rain probability is at least ``rain_threshold``, which is either a scalar or a DataFrame keyed
    by ``race_id`` whose columns are added to the result.
    """
    df = entrants.get_resolved_entries(tables).withColumn("quali_sq", square("quali_s"))
    if isinstance(rain_threshold, DataFrame):
        df = join_lookup(df, rain_threshold, ["race_id"])
    else:
        df = df.withColumn("rain_threshold", lit(float(rain_threshold)))
    if _ATTRIBUTE_DEPENDENT_COLUMNS.intersection(columns):
        df = entrants.with_attributes(df, tables.driver_attrs)
    if "team_score" in columns:
        df = join_shuffled(
            df, entrants.score_teams(tables.team_points), ["race_id", "team"]
        )
    if _WEATHER_DEPENDENT_COLUMNS.intersection(columns):
        race_weather = weather.get_weather_by_race(tables.races, tables.forecasts)
        df = weather.with_weather(df, race_weather, "last_winner")
    elif "won_last_year" in columns:
        df = join_lookup(df, tables.races.select("race_id", "last_winner"), ["race_id"])
    if "won_last_year" in columns:
        won_last_year = when(col("driver") == col("last_winner"), 1).otherwise(0)
        df = df.withColumn("won_last_year", won_last_year)
    if _WET_TIME_FEATURES.intersection(columns):
        wet_time = apply_wet_factor(
            *map(col, ("quali_s", "wet_factor", "rain_prob", "rain_threshold"))
        )
        df = df.withColumns({"wet_quali_s": wet_time, "wet_quali_sq": square(wet_time)})
    return df


def with_history(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Add each driver's mean sector times, and their mean lap time as ``label_s``.

    Each entry's ``session_type`` determines which of last year's sessions it is joined to.
    """
    profile = laps.pace_profile(history).withColumnRenamed("mean_lap_s", "label_s")
    return join_shuffled(entries, profile.drop("n_laps"), laps.SESSION_DRIVER_KEYS)


def build_feature_table(
    tables: Tables,
    columns: Sequence[str],
    session_types: Sequence[str] = (RACE,),
    rain_threshold: float | DataFrame = WET_RAIN_PROB_THRESHOLD,
) -> DataFrame:
    """Return the requested columns and the label per entry and session type, without imputation."""
    entries = build_entry_features(tables, columns, rain_threshold)
    entries = entries.withColumn("session_type", explode(lit(list(session_types))))
    history = tables.laps.where(col("session_type").isin(*session_types))
    return with_history(entries, history).select(*ENTRY_KEYS, *columns, "label_s")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label, i.e. entrants with lap history."""
    return df.where(col("label_s").isNotNull())


def pack_features(feature_names: Sequence[str]) -> Column:
    """Combine the feature columns into a single array of doubles."""
    return array(*feature_names).cast("array<double>")


def unpack_features(
    feature_names: Sequence[str], array_col: str = "features"
) -> list[Column]:
    """Split a feature array into named columns; the inverse of ``pack_features``."""
    return [
        col(array_col)[index].alias(name) for index, name in enumerate(feature_names)
    ]


def unpivot_features(
    df: DataFrame, keys: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    """Unpivot the feature columns into rows of ``feature`` and ``value``."""
    return df.unpivot(list(keys), list(feature_names), "feature", "value")


def impute_features(
    df: DataFrame, groups: Groups, max_length: int, use_median: Column | bool = True
) -> DataFrame:
    """Impute nulls in the ``raw`` array, adding ``features`` and the ``fill_values`` used.

    The fill value is the group median if ``use_median`` is true and the group has a non-null
    value, otherwise 0. ``max_length`` is the length of the longest ``raw`` array.
    """
    if use_median is False:
        df = df.withColumn("medians", lit(None).cast("array<double>"))
    else:
        df = groups.with_medians(
            df, when(lit(use_median), col("raw")), max_length, "medians"
        )
    fill_values = transform(
        "raw", lambda _, index: coalesce(get("medians", index), lit(0.0))
    )
    imputed = zip_with(
        "raw", "fill_values", lambda value, fill_value: coalesce(value, fill_value)
    )
    return (
        df.withColumn("fill_values", fill_values)
        .withColumn("features", imputed)
        .drop("medians")
    )


def get_fill_values_by_race(
    imputed_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the ``fill_values`` used for imputation, with one row per race and feature."""
    exploded_fill_values = explode(
        map_from_arrays(lit(list(feature_names)), "fill_values")
    )
    by_race = imputed_df.select("race_id", "fill_values").distinct()
    return by_race.select(
        "race_id", exploded_fill_values.alias("feature", "fill_value")
    )
