"""Driver pace metrics derived from the timing feed rather than entered manually."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    ln,
    pmod,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    zip_with,
)

from lapcast.functions.numbers import array_mean, array_sum, ms_to_seconds
from lapcast.operators.entrants import ENTRY_KEYS, RACE_DRIVER_KEYS, join_race_columns
from lapcast.operators.laps import (
    SESSION_KEYS,
    is_complete,
    pace_profile,
    aggregate_pace_totals,
    filter_race_laps,
)
from lapcast.operators.results import CHAMPIONSHIP_KEYS, TRACK_KEYS
from lapcast.operators.skew import Groups, join_lookup
from lapcast.session import checkpoint

CLEAN_AIR_GAP_MICROS = 2_000_000
RATING_ITERATIONS = 10
YEARLY_WEIGHT_DECAY = 0.5


def compute_clean_air_means(laps: DataFrame) -> DataFrame:
    """Compute each driver's mean lap time over green-flag race laps that ended in clean air.

    Clean air means a gap of at least ``CLEAN_AIR_GAP_MICROS`` to the car ahead. Sorting a race's
    laps would put them all in one task, so end times are grouped into buckets as wide as that gap
    instead. Only the first lap in a bucket can qualify, and it only needs comparing with the last
    lap in the previous bucket, so one aggregation is enough. This also deduplicates the laps.
    """
    is_eligible = is_complete() & ~col("pit_lap") & (col("track_status") == "clear")
    lap_end_events = filter_race_laps(laps).where(col("ended_at").isNotNull())
    lap_end_events = lap_end_events.select(
        *RACE_DRIVER_KEYS,
        "lap_id",
        unix_micros("ended_at").alias("at"),
        when(is_eligible, col("lap_ms")).alias("lap_ms"),
        explode(lit([0, 1])).alias("ticks_later"),
    )
    end_ts = col("at")
    is_current_bucket = col("ticks_later") == 0
    gap = lit(CLEAN_AIR_GAP_MICROS)
    buckets = lap_end_events.groupBy(
        "race_id", end_ts - pmod(end_ts, gap) + col("ticks_later") * gap
    ).agg(
        F.min(
            when(is_current_bucket, struct("at", "lap_id", "driver", "lap_ms"))
        ).alias("first"),
        F.max(when(~is_current_bucket, end_ts)).alias("car_ahead_at"),
    )
    is_clean_air = col("car_ahead_at").isNull() | (end_ts - col("car_ahead_at") >= gap)
    return (
        buckets.select("race_id", "first.*", "car_ahead_at")
        .where(is_clean_air & col("lap_ms").isNotNull())
        .groupBy(*RACE_DRIVER_KEYS)
        .agg(
            count("*").alias("n_laps"),
            ms_to_seconds(avg("lap_ms")).alias("clean_air_s"),
        )
    )


def compute_wet_factors(
    laps: DataFrame, sessions: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each driver's wet-to-dry lap time ratio, averaged across tracks."""
    conditions = sessions.where(col("rainfall").isNotNull()).select(
        *SESSION_KEYS, "rainfall"
    )
    totals = join_lookup(
        aggregate_pace_totals(filter_race_laps(laps)),
        join_race_columns(conditions, races, *TRACK_KEYS),
        SESSION_KEYS,
        "inner",
    )

    def compute_mean_lap(condition: Column) -> Column:
        return F.sum(when(condition, col("lap_ms"))) / F.sum(
            when(condition, col("n_laps"))
        )

    ratio = try_divide(
        compute_mean_lap(col("rainfall")), compute_mean_lap(~col("rainfall"))
    )
    return (
        totals.groupBy(*TRACK_KEYS, "driver")
        .agg(ratio.alias("ratio"))
        .where(col("ratio").isNotNull())
        .groupBy("series_id", "driver")
        .agg(count("*").alias("n_tracks"), avg("ratio").alias("wet_factor"))
    )


def compute_season_trend(
    laps: DataFrame, sessions: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute the pace ratio, season-to-date average and recent form per driver and race.

    The pace ratio is the driver's mean lap time divided by the field median. Recent form is its
    rolling mean over the current race and the driver's previous two.
    """
    race_calendar = sessions.where(col("round_no").isNotNull()).select(
        *SESSION_KEYS, "season", "round_no"
    )
    race_calendar = join_race_columns(race_calendar, races, "series_id")
    df = checkpoint(
        join_lookup(_compute_race_means(laps), race_calendar, SESSION_KEYS, "inner")
    )
    by_race = Groups.measure(df, "race_id")
    by_driver = Groups.measure(df, *CHAMPIONSHIP_KEYS, "driver")

    df = by_race.with_medians(df, array("mean_lap_s"), 1, "field")
    df = df.withColumn("pace_ratio", try_divide("mean_lap_s", col("field")[0]))
    return by_driver.apply(df, _with_lagged_pace_ratios).select(
        *RACE_DRIVER_KEYS,
        *CHAMPIONSHIP_KEYS,
        "round_no",
        "mean_lap_s",
        "pace_ratio",
        (col("sum_s") / col("n_races")).alias("season_avg_s"),
        array_mean(array("two_back", "one_back", "pace_ratio")).alias("recent_form"),
    )


def compute_recency_weighted_pace(
    entries: DataFrame, laps: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each entrant's recency-weighted mean lap time at the track, through the race's season.

    History is pre-aggregated by season, so each entrant joins to one small array of yearly totals
    rather than to every session.
    """
    join_keys = [*TRACK_KEYS, "driver"]
    yearly_totals = (
        join_race_columns(_compute_race_means(laps), races, *TRACK_KEYS, "season")
        .groupBy(*join_keys, "season")
        .agg(count("*").alias("n"), F.sum("mean_lap_s").alias("sum_s"))
        .groupBy(*join_keys)
        .agg(sort_array(collect_list(struct("season", "n", "sum_s"))).alias("years"))
    )
    df = join_lookup(
        join_race_columns(entries, races, *TRACK_KEYS, "season"),
        yearly_totals,
        join_keys,
    )
    df = df.withColumn(
        "years", F.filter("years", lambda year: year.season <= col("season"))
    )

    # Decaying from the latest season with data gives the same mean and avoids underflow to 0 / 0.
    latest_season = array_max("years.season")
    weights = transform(
        "years.season", lambda season: YEARLY_WEIGHT_DECAY ** (latest_season - season)
    )

    def compute_weighted_sum(field: str) -> Column:
        return array_sum(
            zip_with(col("years")[field], weights, lambda value, weight: value * weight)
        )

    n_sessions = coalesce(array_sum("years.n"), lit(0))
    return df.select(
        *ENTRY_KEYS,
        n_sessions.cast("bigint").alias("n_sessions"),
        try_divide(compute_weighted_sum("sum_s"), compute_weighted_sum("n")).alias(
            "weighted_lap_s"
        ),
    )


def compute_track_neutral_ratings(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Compute each driver's track-adjusted pace ratio per season; below 1 is faster than the field.

    The log of the mean lap time is modelled as a race effect plus a driver effect. These are fitted
    by alternating least squares: each is updated to the mean residual after subtracting the other.
    """
    race_means = _compute_race_means(laps).where(col("mean_lap_s") > 0)
    observations = join_race_columns(race_means, races, *CHAMPIONSHIP_KEYS).select(
        *CHAMPIONSHIP_KEYS,
        *RACE_DRIVER_KEYS,
        ln("mean_lap_s").alias("y"),
        lit(0.0).alias("effect"),
    )
    observations = checkpoint(observations)

    def fit_effects(rows: DataFrame, by_championship: Groups) -> DataFrame:
        by_race = by_championship.within("race_id")
        by_driver = by_championship.within("driver")
        for _ in range(RATING_ITERATIONS):
            rows = by_championship.settled(rows)
            rows = by_race.with_totals(rows, level=avg(col("y") - col("effect")))
            rows = by_driver.with_totals(rows, effect=avg(col("y") - col("level")))
        return rows

    fitted_df = Groups.measure(observations, *CHAMPIONSHIP_KEYS).apply(
        observations, fit_effects
    )
    return fitted_df.groupBy(*CHAMPIONSHIP_KEYS, "driver").agg(
        count("*").alias("n_races"), exp(F.min("effect")).alias("pace_ratio")
    )


def _with_lagged_pace_ratios(rows: DataFrame, by_driver: Groups) -> DataFrame:
    order_cols = ["round_no", "race_id"]
    rows = by_driver.with_running_sums(
        rows, order_cols, sum_s=col("mean_lap_s"), n_races=lit(1)
    )
    return by_driver.with_previous(
        rows, order_cols, "pace_ratio", "one_back", "two_back"
    )


def _compute_race_means(laps: DataFrame) -> DataFrame:
    return pace_profile(filter_race_laps(laps)).select(
        *SESSION_KEYS, "driver", "mean_lap_s"
    )
