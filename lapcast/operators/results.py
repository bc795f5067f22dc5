"""Compute pre-race standings and ranking accuracy from actual race results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    min_by,
    try_divide,
)

from lapcast.functions.numbers import square, zero_below
from lapcast.operators.entrants import (
    ENTRY_KEYS,
    RACE_DRIVER_KEYS,
    score_teams,
    join_race_columns,
)
from lapcast.operators.skew import Groups, join_lookup, join_shuffled
from lapcast.operators.statistics import CORRELATION_TOLERANCE
from lapcast.session import checkpoint

PODIUM_PLACES = 3
CHAMPIONSHIP_KEYS = ("series_id", "season")
TRACK_KEYS = ("series_id", "event_name")


def with_prior_cumulative_sums(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    **measures: Column,
) -> DataFrame:
    """Add the sum of each measure over facts with the same keys and a strictly smaller ``order_col``.

    Rows and facts are unioned into one timeline with a running sum. This keeps the work linear,
    whereas a range join would pair each row with every earlier fact. Null values count as 0.
    """
    increments = facts.groupBy(*keys, order_col).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    timeline = rows.withColumn("is_fact", lit(False)).unionByName(
        increments.withColumn("is_fact", lit(True)), allowMissingColumns=True
    )
    timeline = checkpoint(timeline.fillna(0, list(measures)))
    cumulative_df = Groups.measure(timeline, *keys).with_running_sums(
        timeline, [order_col, "is_fact"], **{name: col(name) for name in measures}
    )
    return cumulative_df.where(~col("is_fact")).drop("is_fact")


def compute_driver_standings(
    entries: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each entrant's starts, points and standing from the season's earlier rounds."""
    df = with_prior_cumulative_sums(
        join_race_columns(
            entries.select(*ENTRY_KEYS), races, *CHAMPIONSHIP_KEYS, "round_no"
        ),
        join_race_columns(results, races, *CHAMPIONSHIP_KEYS, "round_no"),
        [*CHAMPIONSHIP_KEYS, "driver"],
        "round_no",
        n_starts=lit(1),
        season_points=col("points"),
    )
    df = Groups.measure(entries, "race_id").apply(df, _with_standing_rank)
    return df.select(*ENTRY_KEYS, "n_starts", "season_points", "standing")


def compute_team_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the pre-race points and score of every team with a result earlier in the season."""
    team_keys = [*CHAMPIONSHIP_KEYS, "team"]
    team_results = join_race_columns(
        results.dropna(subset="team"), races, *CHAMPIONSHIP_KEYS, "round_no"
    )
    first_rounds = team_results.groupBy(*team_keys).agg(
        F.min("round_no").alias("debut")
    )
    later_races = join_lookup(races, first_rounds, CHAMPIONSHIP_KEYS, "inner").where(
        "round_no > debut"
    )
    df = later_races.select("race_id", "round_no", *team_keys)
    return score_teams(
        with_prior_cumulative_sums(
            df, team_results, team_keys, "round_no", points=col("points")
        )
    )


def compute_position_changes(
    entries: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute the mean number of places each entrant lost at the track in earlier seasons."""
    df = with_prior_cumulative_sums(
        join_race_columns(entries.select(*ENTRY_KEYS), races, *TRACK_KEYS, "season"),
        join_race_columns(
            results.where(_places_lost().isNotNull()), races, *TRACK_KEYS, "season"
        ),
        [*TRACK_KEYS, "driver"],
        "season",
        n_races=lit(1),
        places_lost=_places_lost(),
    )
    mean_change = try_divide("places_lost", "n_races")
    return df.select(*ENTRY_KEYS, "n_races", mean_change.alias("position_change"))


def compute_gains_by_grid_place(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute how often drivers gained places, and the mean position change, per track and grid place."""
    starts = join_race_columns(
        results.where(col("grid_place").isNotNull()), races, "event_name"
    )
    n_gained = count_if(_places_lost() < 0)
    return starts.groupBy("event_name", "grid_place").agg(
        count("*").alias("n_starts"),
        count("finish_place").alias("n_classified"),
        n_gained.alias("n_gained"),
        (n_gained / count("*")).alias("gain_share"),
        avg(_places_lost()).alias("mean_change"),
    )


def compute_ranking_accuracy(
    predictions: DataFrame,
    order_by: str,
    results: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the driver ranking given by ``order_by`` against each race's finishing order.

    Only drivers with both a prediction and a finishing place are compared, and both rankings are
    recomputed over that subset. Drivers are deduplicated by keeping their lowest predicted value.
    ``group_cols`` distinguishes multiple predicted rankings for the same race.
    """
    valid_predictions = predictions.where(col(order_by).isNotNull())
    best_predictions = valid_predictions.groupBy(*RACE_DRIVER_KEYS, *group_cols).agg(
        F.min(order_by).alias("best")
    )
    classified_results = results.where(col("finish_place").isNotNull())
    finish_places = classified_results.select(*RACE_DRIVER_KEYS, "finish_place")
    drivers = join_shuffled(best_predictions, finish_places, RACE_DRIVER_KEYS, "inner")

    by_race = Groups.measure(classified_results, "race_id").within(*group_cols)
    drivers = by_race.apply(drivers, _with_predicted_and_actual_positions)

    rank_error = (col("foretold") - col("actual")).cast("double")
    worse_place = greatest("foretold", "actual")
    n = count("*").cast("double")
    spearman = 1 - try_divide(6 * F.sum(square(rank_error)), n * (n * n - 1))
    return drivers.groupBy("race_id", *group_cols).agg(
        count("*").alias("n_drivers"),
        min_by("driver", "actual").alias("actual_winner"),
        min_by("driver", "foretold").alias("predicted_winner"),
        bool_or(worse_place == 1).alias("winner_hit"),
        count_if(worse_place <= PODIUM_PLACES).cast("int").alias("podium_hits"),
        avg(F.abs(rank_error)).alias("mean_place_error"),
        zero_below(spearman, CORRELATION_TOLERANCE).alias("rank_correlation"),
    )


def _with_standing_rank(rows: DataFrame, by_race: Groups) -> DataFrame:
    rows = by_race.with_position(rows, [desc("season_points")])
    return by_race.within("season_points").with_totals(rows, standing=F.min("position"))


def _with_predicted_and_actual_positions(
    drivers: DataFrame, by_race: Groups
) -> DataFrame:
    drivers = by_race.with_position(drivers, ["best", "driver"], "foretold")
    return by_race.with_position(drivers, ["finish_place", "driver"], "actual")


def _places_lost() -> Column:
    return col("finish_place").cast("bigint") - col("grid_place")
