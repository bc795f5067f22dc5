"""Read and validate per-race model settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    forall,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from lapcast.operators import features
from lapcast.operators.entrants import ENTRY_KEYS
from lapcast.operators.features import FEATURES
from lapcast.operators.skew import Groups, join_shuffled
from lapcast.sources.tables import Tables

DEFAULT_MAX_DEPTH = 3
IMPUTATION_STRATEGIES = ("zero", "median")


def validate_settings(model_settings: DataFrame) -> DataFrame:
    """Normalize the settings and record each race's first validation error, if any, in ``fault``.

    Unknown features are dropped from ``feature_names`` and the rest are deduplicated, keeping the
    first occurrence. ``monotone_signs`` is filtered to stay aligned with the remaining names.
    """
    names = col("feature_names")
    signs = col("monotone_signs")
    known_names = array_distinct(F.filter(names, lambda name: name.isin(*FEATURES)))
    aligned_signs = transform(
        known_names,
        lambda name: get(signs, array_position(names, name).cast("int") - 1),
    )
    max_depth = coalesce("max_depth", lit(DEFAULT_MAX_DEPTH))
    learning_rate = col("learning_rate")
    validation_error = (
        when(~col("fill_rule").isin(*IMPUTATION_STRATEGIES), "unknown_fill_rule")
        .when(size(known_names) == 0, "no_known_feature")
        .when(col("n_trees") < 1, "bad_n_trees")
        .when(max_depth < 1, "bad_max_depth")
        .when(~((learning_rate > 0) & (learning_rate <= 1)), "bad_learning_rate")
        .when(~col("test_percent").between(1, 99), "bad_test_percent")
        .when(
            signs.isNotNull() & ~_has_valid_monotone_signs(signs, names),
            "bad_monotone_signs",
        )
    )
    # Use separate projections: within a single one, a lambda would see the updated feature_names.
    return (
        model_settings.withColumns({"fault": validation_error, "max_depth": max_depth})
        .withColumn("monotone_signs", when(signs.isNotNull(), aligned_signs))
        .withColumn("feature_names", known_names)
    )


def build_configured_features(
    tables: Tables, settings: DataFrame, by_race: Groups
) -> DataFrame:
    """Join entrants to their race's settings and build the configured features.

    ``raw`` holds the values in ``feature_names`` order, and ``features`` holds them after imputation.
    """
    entries = features.build_entry_features(tables, FEATURES)
    entries = join_shuffled(entries, settings, ["race_id"], "inner")
    df = features.with_history(entries, tables.laps)
    df = df.where(~col("history_only") | col("label_s").isNotNull())

    feature_map = map_from_arrays(lit(list(FEATURES)), features.pack_features(FEATURES))
    raw_features = transform("feature_names", lambda name: feature_map[name])
    df = df.select(
        *ENTRY_KEYS,
        "label_s",
        raw_features.alias("raw"),
        *settings.drop("race_id").columns,
    )
    return features.impute_features(
        df, by_race, len(FEATURES), col("fill_rule") == "median"
    )


def _has_valid_monotone_signs(signs: Column, names: Column) -> Column:
    all_valid = forall(signs, lambda sign: sign.isNotNull() & sign.between(-1, 1))
    return (size(signs) == size(names)) & all_valid
