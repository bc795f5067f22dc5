"""Jobs that train a single model on data pooled from many races.

The pooled training set grows with the input, so fitting always uses distributed aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from lapcast.errors import NothingToTrainError
from lapcast.functions.draws import is_sampled
from lapcast.functions.numbers import decimal_mean
from lapcast.models import lap_models
from lapcast.models.boosting import boosting_settings, fit_and_score
from lapcast.models.entrant_models import (
    rank_predictions,
    residual,
    with_target_and_weight,
)
from lapcast.models.recipes import FROM_LAPS, MONOTONE
from lapcast.models.spark_ml import fit_pipeline
from lapcast.operators import features
from lapcast.operators.entrants import ENTRY_KEYS, join_race_laps, join_race_columns
from lapcast.operators.features import (
    build_feature_table,
    impute_features,
    filter_labelled,
    pack_features,
)
from lapcast.operators.skew import Groups, join_lookup
from lapcast.session import checkpoint, resolve_output_dir
from lapcast.sources.tables import Tables

POOLED_LAP_FEATURES = ("quali_s", "rain_prob", "temp_c")
WALK_FORWARD_FEATURES = ("quali_s", "rain_prob", "temp_c", "team_score", "clean_air_s")
WALK_FORWARD_TREE_PARAMS = {"n_trees": 100, "learning_rate": 0.1, "max_depth": 3}


def pooled_lap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entrants with a qualifying time using one model trained on laps from all races.

    Races without lap history are ranked too.
    """
    entries, lap_stats = _entries_with_train_laps(Tables.from_folder(spark, data_dir))
    df = entries.withColumns(
        {
            "pool": lit(0),
            "features": pack_features(POOLED_LAP_FEATURES),
            "boosting": FROM_LAPS.boosting(),
        }
    )
    return _build_lap_ranking(
        fit_and_score(df, ["pool"], on_cluster=True).scored, lap_stats
    )


def export_pooled_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the pooled lap model with MLlib, and save it for any Spark application to load.

    The ``PipelineModel`` is saved to ``pipeline``. Return that model's ranking, which uses the
    same holdout set and columns as ``pooled_lap_model``.
    """
    entries, lap_stats = _entries_with_train_laps(Tables.from_folder(spark, data_dir))
    pipeline = fit_pipeline(entries, POOLED_LAP_FEATURES, FROM_LAPS)
    pipeline.write().overwrite().save(
        f"{resolve_output_dir(spark, output_dir)}/pipeline"
    )
    return _build_lap_ranking(pipeline.transform(entries), lap_stats)


def pooled_monotone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labelled entries using one model with monotonic constraints, trained on all races."""
    feature_names = MONOTONE.features
    df = filter_labelled(
        build_feature_table(Tables.from_folder(spark, data_dir), feature_names)
    )
    df = df.select(
        *ENTRY_KEYS, "quali_s", "label_s", pack_features(feature_names).alias("raw")
    )
    df = checkpoint(df.withColumn("pool", lit(0)))
    df = impute_features(df, Groups.sliced(df, "pool"), len(feature_names)).drop(
        "raw", "fill_values"
    )

    is_test = is_sampled(MONOTONE.test_percent, MONOTONE.seed, "entry_id")
    df = with_target_and_weight(df, ~is_test).withColumn(
        "boosting", MONOTONE.boosting()
    )
    df = _require_training_rows(df, "No entrant with history is left to train on.")
    scored_df = fit_and_score(df, ["pool"], on_cluster=True).scored
    mae_s = scored_df.where(is_test).agg(decimal_mean(F.abs(residual()))).first()[0]
    return _rank_predictions(scored_df).select(
        *ENTRY_KEYS,
        *features.unpack_features(feature_names),
        "label_s",
        when(is_test, "test").otherwise("train").alias("role"),
        "predicted_s",
        "position",
        lit(mae_s).cast("double").alias("mae_s"),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each season with a model trained only on earlier seasons, to avoid data leakage."""
    tables = Tables.from_folder(spark, data_dir)
    feature_names = WALK_FORWARD_FEATURES
    df = filter_labelled(build_feature_table(tables, feature_names)).dropna(
        subset="quali_s"
    )
    df = join_race_columns(df, tables.races, "season").withColumn(
        "raw", pack_features(feature_names)
    )
    df = impute_features(
        df, Groups.measure(tables.qualifying, "race_id"), len(feature_names)
    )
    df = checkpoint(df.select("entry_id", "race_id", "season", "label_s", "features"))

    seasons = sorted(row.season for row in df.select("season").distinct().collect())
    test_season = explode(lit(seasons[1:]).cast("array<int>"))
    folds_df = df.withColumn("tested", test_season).where(
        col("season") <= col("tested")
    )
    is_train = col("season") < col("tested")
    folds_df = folds_df.withColumn(
        "boosting", boosting_settings(**WALK_FORWARD_TREE_PARAMS)
    )
    scored_df = fit_and_score(
        with_target_and_weight(folds_df, is_train), ["tested"], on_cluster=True
    ).scored

    fold_metrics = scored_df.groupBy("tested").agg(
        count_if(is_train).alias("n_train"),
        decimal_mean(when(is_train, col("label_s"))).alias("baseline_s"),
        decimal_mean(when(~is_train, F.abs(residual()))).alias("mae_s"),
    )
    return join_lookup(scored_df.where(~is_train), fold_metrics, ["tested"]).select(
        "entry_id",
        "race_id",
        "season",
        "label_s",
        "n_train",
        "baseline_s",
        "predicted_s",
        "mae_s",
    )


def _entries_with_train_laps(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return entries with a qualifying time as weighted training rows, and stats for all their laps."""
    entries = features.build_entry_features(tables, POOLED_LAP_FEATURES).dropna(
        subset="quali_s"
    )
    entries = checkpoint(entries.select(*ENTRY_KEYS, *POOLED_LAP_FEATURES))
    is_test = is_sampled(FROM_LAPS.test_percent, FROM_LAPS.seed, *lap_models.PAIR_KEY)
    entry_laps = join_race_laps(entries, tables.laps).withColumn("is_test", is_test)
    lap_stats = lap_models.aggregate_laps(entry_laps)

    training_columns = {"target": col("train_mean_s"), "weight": col("n_train_laps")}
    df = lap_models.with_train_lap_stats(entries, lap_stats).withColumns(
        training_columns
    )
    return (
        _require_training_rows(
            df, "No entrant with a qualifying time has a lap to train on."
        ),
        lap_stats,
    )


def _build_lap_ranking(scored_df: DataFrame, lap_stats: DataFrame) -> DataFrame:
    predictions = scored_df.select("entry_id", "predicted_s")
    holdout_df = join_lookup(
        lap_stats.dropna(subset="test_ms"), predictions, ["entry_id"]
    )
    mae_s = holdout_df.agg(lap_models.holdout_mae()).first()[0]
    lap_stats_columns = ("n_laps", "n_train_laps", "train_mean_s")
    ranking = _rank_predictions(
        scored_df.select(
            *ENTRY_KEYS, *POOLED_LAP_FEATURES, *lap_stats_columns, "predicted_s"
        )
    )
    return ranking.withColumn("mae_s", lit(mae_s).cast("double"))


def _require_training_rows(df: DataFrame, error_message: str) -> DataFrame:
    df = checkpoint(df)
    if df.where(col("weight") > 0).isEmpty():
        raise NothingToTrainError(error_message)
    return df


def _rank_predictions(scored_df: DataFrame) -> DataFrame:
    race_groups = Groups.measure(scored_df, "race_id")
    return rank_predictions(
        scored_df.withColumn("tie_break", col("quali_s")), race_groups
    ).drop("tie_break")
