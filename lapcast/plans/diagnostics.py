"""Model diagnostics jobs: residuals, chart data and simple baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from lapcast.functions.numbers import decimal_mean, zero_below
from lapcast.models import entrant_models
from lapcast.models.entrant_models import predict, prepare_features, residual
from lapcast.models.recipes import MONOTONE, WITH_CLEAN_AIR, WITH_TEAM_FORM
from lapcast.operators.entrants import (
    ENTRY_KEYS,
    get_resolved_entries,
    join_race_columns,
)
from lapcast.operators.features import build_feature_table
from lapcast.operators.results import compute_ranking_accuracy
from lapcast.operators.skew import Groups
from lapcast.operators.statistics import with_linear_fit
from lapcast.sources.tables import Tables

RESIDUAL_TOLERANCE_S = 1e-5
SLOPE_TOLERANCE = 1e-9


def driver_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drivers in each series by their mean residual under the team-form model."""
    tables = Tables.from_folder(spark, data_dir)
    ranking = predict(prepare_features(tables, [WITH_TEAM_FORM])).ranking
    by_driver = join_race_columns(ranking, tables.races, "series_id").groupBy(
        "series_id", "driver"
    )
    driver_stats = by_driver.agg(
        count("*").alias("n_entries"),
        decimal_mean("label_s").alias("mean_label_s"),
        decimal_mean("predicted_s").alias("mean_predicted_s"),
        decimal_mean(residual()).alias("residual_s"),
    )
    by_series = Groups.measure(driver_stats, "series_id")
    return by_series.with_position(
        driver_stats, ["residual_s", "driver"], "residual_rank"
    )


def predicted_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each race's top three using the monotone recipe, with the gap to the winner."""
    prediction = predict(
        prepare_features(Tables.from_folder(spark, data_dir), [MONOTONE])
    )
    return entrant_models.get_podiums(prediction.ranking)


def effect_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points for two charts: unimputed clean-air pace and team score vs. the prediction."""
    tables = Tables.from_folder(spark, data_dir)
    chart_cols = ["clean_air_s", "team_score", "wet_quali_sq"]
    ranking = predict(
        prepare_features(tables, [WITH_CLEAN_AIR, WITH_TEAM_FORM], chart_cols)
    ).ranking
    is_team = col("recipe") == WITH_TEAM_FORM.name
    return ranking.select(
        when(is_team, "team").otherwise("pace").alias("chart"),
        *ENTRY_KEYS,
        when(is_team, col("team_score")).otherwise(col("clean_air_s")).alias("x_value"),
        when(is_team, col("wet_quali_sq")).alias("shade"),
        "predicted_s",
    )


def qualifying_line_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress race pace on qualifying time, as a linear baseline for the boosted models."""
    tables = Tables.from_folder(spark, data_dir)
    timed = build_feature_table(tables, ["quali_s"]).dropna(subset="quali_s")
    return Groups.measure(tables.qualifying, "race_id").apply(
        timed, _rank_by_linear_fit
    )


def backtest_qualifying_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the qualifying order alone predicted each race's result."""
    tables = Tables.from_folder(spark, data_dir)
    accuracy = compute_ranking_accuracy(
        get_resolved_entries(tables), "quali_s", tables.race_results
    )
    return accuracy.drop("actual_winner", "predicted_winner")


def _rank_by_linear_fit(timed: DataFrame, by_race: Groups) -> DataFrame:
    rows = with_linear_fit(timed, by_race, "quali_s", "label_s").where(col("n_fit") > 0)
    rows = rows.withColumnRenamed("fitted", "predicted_s")
    rows = rows.withColumn("residual_s", zero_below(residual(), RESIDUAL_TOLERANCE_S))
    rows = by_race.with_totals(rows, mae_s=avg(F.abs("residual_s")))

    # Rank by qualifying time so that rounding error can't reorder rows when the slope is near 0.
    direction = when(col("slope") < -SLOPE_TOLERANCE, -1).otherwise(1)
    return by_race.with_position(rows, [direction * col("quali_s"), "entry_id"]).drop(
        "slope"
    )
