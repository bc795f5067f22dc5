"""Jobs that resolve race entries, build their features and report missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
)

from lapcast.errors import NothingToTrainError
from lapcast.functions.numbers import ms_to_seconds
from lapcast.operators import entrants, features, quality, settings, statistics
from lapcast.operators.entrants import (
    ENTRY_KEYS,
    RACE_DRIVER_KEYS,
    get_resolved_entries,
    join_race_columns,
)
from lapcast.operators.features import FEATURES, build_feature_table, filter_labelled
from lapcast.operators.skew import Groups, join_lookup
from lapcast.operators.splits import with_holdout
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources.race_table import publish
from lapcast.sources.reports import write_report
from lapcast.sources.tables import Tables

# The correlation matrices cover these seven features and the label.
CORRELATION_FEATURES = (
    "wet_quali_sq",
    "rain_prob",
    "temp_c",
    "team_score",
    "won_last_year",
    "season_avg_s",
    "sector_total_s",
)
CORRELATION_COLUMNS = (*CORRELATION_FEATURES, "label_s")

# Random seed for each test set percentage in use.
HOLDOUT_SEEDS = {10: 39, 20: 38, 30: 37}

_MEDIAN_IMPUTED_FEATURES = ("quali_s", "team_score", "clean_air_s", "position_change")
_SEASON_IMPUTED_FEATURES = (
    "quali_s",
    "sector_total_s",
    "team_score",
    "clean_air_s",
    "position_change",
)
_NULLABLE_FEATURES = (
    "quali_s",
    "wet_quali_s",
    "sector_total_s",
    "wet_factor",
    "season_points",
    "season_avg_s",
    "clean_air_s",
    "position_change",
    "team_score",
)


def resolve_entrants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every entry with its driver code, and write unresolved names to ``unknown_names``."""
    entries = get_resolved_entries(Tables.from_folder(spark, data_dir))
    report_path = f"{resolve_output_dir(spark, output_dir)}/unknown_names"
    write_report(
        entrants.find_unresolved_names(entries),
        report_path,
        "Names without a driver code",
    )

    entry_counts = entries.groupBy(*RACE_DRIVER_KEYS).agg(
        count("*").alias("times_listed")
    )
    return join_lookup(entries, entry_counts, RACE_DRIVER_KEYS).select(
        *entries.columns, "times_listed"
    )


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's championship points as a fraction of the leader's, per race."""
    return entrants.score_teams(Tables.from_folder(spark, data_dir).team_points)


def race_readiness(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report which races have enough labelled entries to train on, and why the others don't.

    With ``strict``, raise ``NothingToTrainError`` if any race isn't ready.
    """
    tables = Tables.from_folder(spark, data_dir)
    report = quality.check_training_readiness(
        tables.races,
        quality.reconcile_drivers(get_resolved_entries(tables), tables.laps),
    )
    if strict:
        report = checkpoint(report)
        not_ready_df = report.where(col("status") != "ready")
        n_not_ready, first_race = not_ready_df.agg(
            count("*"), F.min(struct("race_id", "status"))
        ).first()
        if n_not_ready:
            raise NothingToTrainError(
                f"Races without training rows: {n_not_ready}. "
                f"The first is race {first_race.race_id} ({first_race.status})."
            )
    return report


def driver_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile entries with lap history in both directions to find new drivers and mistyped codes."""
    tables = Tables.from_folder(spark, data_dir)
    matches = quality.reconcile_drivers(
        get_resolved_entries(tables).dropna(subset="driver"), tables.laps
    )
    drivers_with_attrs = tables.driver_attrs.select(
        *RACE_DRIVER_KEYS, lit(True).alias("has_attrs")
    )
    report = matches.join(drivers_with_attrs, list(RACE_DRIVER_KEYS), "left").fillna(
        {"has_attrs": False}
    )
    return report.drop("n_timed")


def entrant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models' feature table: each entrant's label and all features, before imputation."""
    return build_feature_table(Tables.from_folder(spark, data_dir), ["team", *FEATURES])


def lap_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entrant's qualifying time to each of their race laps from the previous year."""
    tables = Tables.from_folder(spark, data_dir)
    entries = get_resolved_entries(tables)
    if not entrants.has_matching_laps(entries, tables.laps):
        raise NothingToTrainError(
            "No entrant with a qualifying time has a timed race lap."
        )
    entry_laps = entrants.join_race_laps(entries, tables.laps)
    lap_s = ms_to_seconds("lap_ms").alias("lap_s")
    return entry_laps.select("entry_id", "lap_id", *RACE_DRIVER_KEYS, "quali_s", lap_s)


def median_filled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the labelled entries with missing features imputed from per-race medians.

    The medians are written to ``fill_values`` so that scoring can reuse the same values.
    """
    tables = Tables.from_folder(spark, data_dir)
    df = filter_labelled(build_feature_table(tables, _MEDIAN_IMPUTED_FEATURES))
    df = df.select(
        *ENTRY_KEYS,
        "label_s",
        features.pack_features(_MEDIAN_IMPUTED_FEATURES).alias("raw"),
    )
    race_groups = Groups.measure(tables.qualifying, "race_id")
    df = checkpoint(
        features.impute_features(df, race_groups, len(_MEDIAN_IMPUTED_FEATURES))
    )

    medians = features.get_fill_values_by_race(df, _MEDIAN_IMPUTED_FEATURES)
    publish(resolve_output_dir(spark, output_dir), {"fill_values": medians})
    n_filled = (size("raw") - size(array_compact("raw"))).alias("n_filled")
    return df.select(
        *ENTRY_KEYS,
        *features.unpack_features(_MEDIAN_IMPUTED_FEATURES),
        "label_s",
        n_filled,
    )


def configured_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's imputed values for the features configured for their race."""
    tables = Tables.from_folder(spark, data_dir)
    imputation_settings = tables.model_settings.where(
        col("fill_rule").isin(*settings.IMPUTATION_STRATEGIES)
    )
    race_groups = Groups.measure(tables.qualifying, "race_id")
    df = settings.build_configured_features(
        tables, settings.validate_settings(imputation_settings), race_groups
    )
    return df.select("*", posexplode("feature_names").alias("slot", "feature")).select(
        "entry_id",
        "feature",
        "race_id",
        (col("slot") + 1).alias("feature_no"),
        get("features", "slot").alias("feature_value"),
        get("raw", "slot").isNull().alias("was_filled"),
        "label_s",
    )


def feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature and season to identify incomplete lookup tables."""
    return quality.count_missing_by_season(
        _load_features_with_season(spark, data_dir, _NULLABLE_FEATURES),
        _NULLABLE_FEATURES,
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians per season, for imputation in models that pool many races."""
    df = _load_features_with_season(spark, data_dir, _SEASON_IMPUTED_FEATURES)
    return statistics.compute_approx_medians(df, "season", _SEASON_IMPUTED_FEATURES)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an exact-size train/test split of each race's labelled entries per test percentage."""
    tables = Tables.from_folder(spark, data_dir)
    seeds_by_percent = map_from_arrays(
        lit(list(HOLDOUT_SEEDS)), lit(list(HOLDOUT_SEEDS.values()))
    )
    df = filter_labelled(build_feature_table(tables, [])).select(
        "entry_id", "race_id", explode(seeds_by_percent).alias("test_percent", "seed")
    )
    groups = Groups.measure(tables.qualifying, "race_id").within("test_percent")
    split_df = with_holdout(df, groups, col("test_percent"), col("seed"), ["entry_id"])
    return split_df.select(
        "entry_id", "test_percent", "race_id", "n_rows", "n_test", "is_test"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of ``CORRELATION_FEATURES`` and the label for each race."""
    df = build_feature_table(Tables.from_folder(spark, data_dir), CORRELATION_FEATURES)
    return statistics.compute_correlation_matrix(df, "race_id", CORRELATION_COLUMNS)


def season_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix per season, so that the weather features also have variance."""
    df = _load_features_with_season(spark, data_dir, CORRELATION_FEATURES)
    return statistics.compute_correlation_matrix(df, "season", CORRELATION_COLUMNS)


def _load_features_with_season(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    tables = Tables.from_folder(spark, data_dir)
    return join_race_columns(
        build_feature_table(tables, columns), tables.races, "season"
    )
