"""Split each driver's race into stints and the pit stops between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, regr_slope, when

from lapcast.functions.numbers import ms_to_seconds, zero_below
from lapcast.operators.entrants import RACE_DRIVER_KEYS
from lapcast.operators.laps import filter_race_laps
from lapcast.operators.skew import Groups, GroupTransform

SLOPE_TOLERANCE = 1e-9
PIT_LOSS_TOLERANCE_S = 1e-6


def compute_stints(laps: DataFrame) -> DataFrame:
    """Group consecutive non-pit laps into stints, with representative lap time mean and slope."""

    def aggregate_stints(rows: DataFrame, by_driver: Groups) -> DataFrame:
        lap_s = ms_to_seconds(_representative_lap_ms())
        slope = zero_below(regr_slope(lap_s, "lap_number"), SLOPE_TOLERANCE)
        aggregates = {
            "n_used": count(lap_s),
            "mean_lap_s": avg(lap_s),
            "loss_s_per_lap": slope,
        }
        return _aggregate_consecutive_laps(
            rows, by_driver, ~_is_in_pits(), "stint_no", aggregates
        )

    return _apply_per_driver(laps, aggregate_stints)


def compute_pit_stops(laps: DataFrame) -> DataFrame:
    """Group consecutive pit laps into stops, with loss vs. the driver's median representative lap.

    The loss is null unless the stop is complete (in- and out-lap) and all laps are timed and green.
    """

    def aggregate_stops(rows: DataFrame, by_driver: Groups) -> DataFrame:
        rows = by_driver.with_medians(
            rows, array(_representative_lap_ms().cast("double")), 1, "median_ms"
        )
        median_ms = F.max(col("median_ms")[0])
        n_laps = count("*")
        is_valid_stop = (n_laps >= 2) & (count_if(_is_green_and_timed()) == n_laps)
        loss = zero_below(
            ms_to_seconds(F.sum("lap_ms") - n_laps * median_ms), PIT_LOSS_TOLERANCE_S
        )
        aggregates = {
            "normal_lap_s": ms_to_seconds(median_ms),
            "loss_s": when(is_valid_stop, loss),
        }
        return _aggregate_consecutive_laps(
            rows, by_driver, _is_in_pits(), "stop_no", aggregates
        )

    return _apply_per_driver(laps, aggregate_stops)


def _apply_per_driver(laps: DataFrame, transform: GroupTransform) -> DataFrame:
    rows = filter_race_laps(laps).where(col("driver").isNotNull())
    rows = rows.select(
        *RACE_DRIVER_KEYS, "lap_id", "lap_number", "lap_ms", "pit_lap", "track_status"
    )
    return Groups.measure(rows, *RACE_DRIVER_KEYS).apply(
        rows,
        lambda df, groups: transform(groups.distinct(df), groups),
        cheap_to_reread=True,
    )


def _aggregate_consecutive_laps(
    rows: DataFrame,
    by_driver: Groups,
    condition: Column,
    number_col: str,
    totals: dict[str, Column],
) -> DataFrame:
    """Number and aggregate each driver's runs of consecutive laps that match ``condition``."""
    # Gaps and islands: laps in one run have the same number of non-matching laps before them.
    rows = by_driver.with_running_sums(
        rows, ["lap_number", "lap_id"], run=(~condition).cast("int")
    )
    lap_bounds = {"first_lap": F.min("lap_number"), "last_lap": F.max("lap_number")}
    totals = {**lap_bounds, "n_laps": count("*"), **totals}
    by_run = rows.where(condition).groupBy(*RACE_DRIVER_KEYS, "run")
    runs = by_run.agg(*[agg.alias(name) for name, agg in totals.items()])
    return by_driver.with_position(runs, ["run"], number_col).select(
        *RACE_DRIVER_KEYS, number_col, *totals
    )


def _is_in_pits() -> Column:
    return col("pit_lap").eqNullSafe(True)


def _is_green_and_timed() -> Column:
    return (col("track_status") == "clear") & (col("lap_ms") > 0)


def _representative_lap_ms() -> Column:
    """Return ``lap_ms`` for timed, green-flag, non-pit laps after lap 1, and null otherwise."""
    is_representative = (
        ~col("pit_lap") & _is_green_and_timed() & (col("lap_number") > 1)
    )
    return when(is_representative, col("lap_ms"))
