"""Models of single laps from qualifying time.

Under squared loss, laps with the same features act like one point with their count and mean.
The laps are reduced to such points by aggregation, and no lap ever reaches Python.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, try_divide, var_pop, when

from lapcast.functions.numbers import to_decimal, ms_to_seconds, square, zero_below
from lapcast.models.boosting import fit_and_score
from lapcast.models.entrant_models import Prediction, rank_predictions
from lapcast.models.recipes import FROM_LAPS, Recipe
from lapcast.operators.entrants import RACE_DRIVER_KEYS, join_race_laps
from lapcast.operators.features import pack_features
from lapcast.operators.laps import filter_timed_race_laps
from lapcast.operators.skew import Groups, join_lookup, join_shuffled
from lapcast.operators.splits import with_holdout
from lapcast.session import checkpoint

PAIR_KEY = ("entry_id", "lap_id")
MSE_TOLERANCE = 1e-9
_POINT_KEY = ("race_id", "quali_s")


def with_lap_stats(entries: DataFrame, laps: DataFrame) -> DataFrame:
    """The timed entries with the count, sum and variance of their laps; null if they have none."""
    by_driver = filter_timed_race_laps(laps).groupBy(*RACE_DRIVER_KEYS)
    totals = by_driver.agg(
        F.count("*").alias("n_laps"),
        F.sum("lap_ms").alias("sum_ms"),
        var_pop(ms_to_seconds("lap_ms")).alias("variance"),
    )
    return join_lookup(
        entries.where(col("quali_s").isNotNull()), totals, RACE_DRIVER_KEYS
    )


def aggregate_laps(pairs: DataFrame) -> DataFrame:
    """Shrink pairs marked ``is_test``: an entry's train laps become one row with their sum.

    Held-out laps keep their time, as ``test_ms``, because an absolute error needs each one.
    """
    test_ms = when(col("is_test"), col("lap_ms")).alias("test_ms")
    tallies = pairs.groupBy("entry_id", *_POINT_KEY, test_ms)
    return checkpoint(
        tallies.agg(F.count("*").alias("n"), F.sum("lap_ms").alias("sum_ms"))
    )


def with_train_lap_stats(entries: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add each entry's ``n_laps``, and the count, sum and mean of those that train."""
    trains = col("test_ms").isNull()
    by_entry = tallies.groupBy("entry_id").agg(
        F.sum("n").alias("n_laps"),
        F.sum(when(trains, col("n"))).alias("n_train_laps"),
        F.sum(when(trains, col("sum_ms"))).alias("train_ms"),
    )
    return (
        join_shuffled(entries, by_entry, ["entry_id"])
        .withColumn(
            "train_mean_s", ms_to_seconds(col("train_ms") / col("n_train_laps"))
        )
        .fillna(0, ["n_laps", "n_train_laps"])
    )


def holdout_mae() -> Column:
    """The aggregate mean absolute error of held-out tallies that have their ``predicted_s``."""
    errors = F.abs(ms_to_seconds("test_ms") - col("predicted_s")) * col("n")
    return F.sum(to_decimal(errors)).cast("double") / F.sum("n")


def predict_lap_times(
    entries: DataFrame,
    laps: DataFrame,
    recipe: Recipe = FROM_LAPS,
    keep_nodes: bool = False,
) -> Prediction:
    """Fit each race's lap-level model on an exact holdout, and rank all of its entries."""
    entries = checkpoint(entries)
    by_race = Groups.measure(entries, "race_id")
    tallies = aggregate_laps(_pairs_with_holdout(entries, laps, recipe))
    rows = by_race.with_totals(
        with_train_lap_stats(entries, tallies),
        n_train=F.sum("n_train_laps"),
        n_test=F.sum(col("n_laps") - col("n_train_laps")),
    )
    rows = checkpoint(rows.where(col("n_train") > 0))
    by_time = rows.dropna(subset="quali_s").groupBy(*_POINT_KEY)
    points = by_time.agg(*_weight_and_target_aggs("n_train_laps", "train_ms"))
    fit = fit_and_score(
        _with_fit_columns(points, recipe), ["race_id"], pack_trees=keep_nodes
    )

    predictions = fit.scored.select(*_POINT_KEY, "predicted_s")
    held_out = join_shuffled(tallies.dropna(subset="test_ms"), predictions, _POINT_KEY)
    errors = held_out.groupBy("race_id").agg(holdout_mae().alias("mae_s"))
    scored = join_lookup(
        join_shuffled(rows, predictions, _POINT_KEY), errors, ["race_id"]
    )
    ranking = rank_predictions(scored, by_race).withColumn(
        "features", pack_features(["quali_s"])
    )
    names = {"recipe": lit(recipe.name), "feature_names": lit(["quali_s"])}
    entrants = rows.withColumn("features", pack_features(["quali_s"]))
    named = (frame.withColumns(names) for frame in (ranking, fit.models, entrants))
    return Prediction(*named, fit.n_models)


def compute_loss_curves(
    entries: DataFrame, laps: DataFrame, recipe: Recipe = FROM_LAPS
) -> DataFrame:
    """Per race, the mean squared error on all of its laps after 0, 1, ... trees with any cuts.

    It is the scatter of the laps around their point's mean, which no tree can lower, plus the
    error on those means.
    """
    rows = checkpoint(with_lap_stats(entries, laps).where(col("n_laps").isNotNull()))
    pooled = rows.groupBy(*_POINT_KEY).agg(*_weight_and_target_aggs("n_laps", "sum_ms"))
    off_target = ms_to_seconds(col("sum_ms") / col("n_laps")) - col("target")
    points = (
        join_lookup(rows, pooled, _POINT_KEY)
        .groupBy(*pooled.columns)
        .agg(
            F.sum(col("n_laps") * (col("variance") + square(off_target))).alias(
                "scatter"
            )
        )
    )
    points = _with_fit_columns(points, replace(recipe, max_bins=None))
    fit = fit_and_score(points, ["race_id"], stages=range(recipe.n_trees + 1))

    loss = col("scatter") + col("weight") * square(col("target") - col("stage_s"))
    curves = (
        fit.scored.select("*", posexplode("staged_s").alias("n_trees", "stage_s"))
        .groupBy("race_id", "n_trees")
        .agg(
            F.sum("weight").alias("n_rows"),
            (F.sum(loss) / F.sum("weight")).alias("mse"),
        )
    )
    # The running minimum only irons out rounding, once a curve has gone flat.
    lowest = F.min("mse").over(Window.partitionBy("race_id").orderBy("n_trees"))
    return curves.withColumn("mse", lowest).select(
        "race_id",
        "n_trees",
        "n_rows",
        zero_below("mse", MSE_TOLERANCE).alias("train_mse"),
    )


def _pairs_with_holdout(
    entries: DataFrame, laps: DataFrame, recipe: Recipe
) -> DataFrame:
    pairs = checkpoint(join_race_laps(entries, laps).drop("driver"))
    hold_out = partial(
        with_holdout, percent=recipe.test_percent, seed=recipe.seed, key=PAIR_KEY
    )
    return Groups.measure(pairs, "race_id").apply(pairs, hold_out, cheap_to_reread=True)


def _weight_and_target_aggs(count: str, sum_ms: str) -> list[Column]:
    mean_s = ms_to_seconds(try_divide(F.sum(sum_ms), F.sum(count)))
    return [F.sum(count).alias("weight"), mean_s.alias("target")]


def _with_fit_columns(points: DataFrame, recipe: Recipe) -> DataFrame:
    no_fill = array(lit(None).cast("double"))
    return points.withColumns(
        {
            "features": pack_features(["quali_s"]),
            "fill_values": no_fill,
            "boosting": recipe.boosting(),
        }
    )
