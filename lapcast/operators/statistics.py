"""Correlations, linear regression and sketches, all computed as mergeable aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from lapcast.functions.numbers import ms_to_seconds, zero_below
from lapcast.operators.entrants import RACE_DRIVER_KEYS, join_race_columns
from lapcast.operators.features import unpivot_features, pack_features
from lapcast.operators.laps import is_complete
from lapcast.operators.skew import Groups

CORRELATION_TOLERANCE = 1e-9
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def compute_correlation_matrix(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of ``columns``, per ``key``.

    Each pair uses the rows where both are non-null, and r is null if either is constant there.
    One triangle is computed and then mirrored, so the matrix is exactly symmetric.
    """
    indices_a, indices_b = zip(*combinations_with_replacement(range(len(columns)), 2))
    triangle = inline(arrays_zip(lit(list(indices_a)), lit(list(indices_b)))).alias(
        "a", "b"
    )
    exploded = rows.select(key, pack_features(columns).alias("values"), triangle)

    value_a = get("values", "a")
    value_b = get("values", "b")
    x = when(value_b.isNotNull(), value_a)
    y = when(value_a.isNotNull(), value_b)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped_r = greatest(lit(-1.0), least(lit(1.0), r))
    is_defined = _varies(x) & _varies(y) & r.isNotNull() & ~isnan(r)
    pairs = exploded.groupBy(key, "a", "b").agg(
        count(x).alias("n_pairs"),
        when(is_defined, zero_below(clamped_r, CORRELATION_TOLERANCE)).alias("r"),
    )

    name_a, name_b = (get(lit(list(columns)), index_col) for index_col in ("a", "b"))
    symmetric_pairs = array(
        struct(name_a.alias("col_a"), name_b.alias("col_b")),
        struct(name_b.alias("col_a"), name_a.alias("col_b")),
    )
    return pairs.select(key, inline(array_distinct(symmetric_pairs)), "n_pairs", "r")


def with_linear_fit(
    rows: DataFrame, groups: Groups, x_col: str, y_col: str
) -> DataFrame:
    """Fit a least-squares line per group, adding ``n_fit``, ``slope`` and the ``fitted`` value.

    The slope is 0 if x is constant, and ``fitted`` is null if no row has both x and y.
    """
    x = when(col(y_col).isNotNull(), col(x_col))
    y = when(col(x_col).isNotNull(), col(y_col))
    moments = {
        "_mean_x": avg(x),
        "_mean_y": avg(y),
        "_min_x": F.min(x),
        "_max_x": F.max(x),
        "_variance": var_pop(x),
        "_covariance": covar_pop(x, y),
    }
    rows = groups.with_totals(rows, n_fit=count(x), **moments)
    raw_slope = when(
        col("_min_x") < col("_max_x"), try_divide("_covariance", "_variance")
    )
    slope = coalesce(raw_slope, lit(0.0))
    fitted = col("_mean_y") + slope * (col(x_col) - col("_mean_x"))
    return rows.withColumns({"slope": slope, "fitted": fitted}).drop(*moments)


def compute_lap_time_quantiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the exact mean and approximate p10/p50/p90 lap times per track and session type."""
    timed_laps = join_race_columns(
        laps.where(col("lap_ms").isNotNull()), races, "event_name"
    )
    deciles = percentile_approx("lap_ms", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return timed_laps.groupBy("event_name", "session_type").agg(
        count("*").alias("n_laps"),
        ms_to_seconds(avg("lap_ms")).alias("mean_lap_s"),
        *[
            ms_to_seconds(deciles[i]).alias(name)
            for i, name in enumerate(("p10_s", "p50_s", "p90_s"))
        ],
    )


def compute_approx_medians(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's non-null count and approximate median (0 if all null) per ``key``."""
    median = percentile_approx("value", 0.5, QUANTILE_ACCURACY)
    return (
        unpivot_features(rows, [key], columns)
        .groupBy(key, "feature")
        .agg(
            count("value").alias("n_values"),
            coalesce(median, lit(0.0)).alias("fill_value"),
        )
    )


def approx_count_distinct_drivers(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate the number of distinct drivers with complete laps per season, per track and overall.

    A driver code is unique only within a series. The laps are read once: the HyperLogLog sketches
    of each season and track are merged into the three scopes.
    """
    drivers = laps.where(is_complete()).groupBy(*RACE_DRIVER_KEYS).count()
    drivers = join_race_columns(drivers, races, "series_id", "season", "event_name")
    sketches = drivers.groupBy("season", "event_name").agg(
        F.sum("count").alias("n_laps"),
        hll_sketch_agg(xxhash64("series_id", "driver"), DISTINCT_SKETCH_BITS).alias(
            "persons"
        ),
    )
    scopes = map_from_arrays(
        lit(["season", "track", "all"]),
        array(col("season").cast("string"), col("event_name"), lit("all")),
    )
    return (
        sketches.select(
            explode(scopes).alias("scope", "scope_value"), "n_laps", "persons"
        )
        .groupBy("scope", "scope_value")
        .agg(
            F.sum("n_laps").alias("n_laps"),
            hll_sketch_estimate(hll_union_agg("persons")).alias("approx_drivers"),
        )
    )


def _varies(value: Column) -> Column:
    # Compare min and max, since rounding error can give a constant column a nonzero variance.
    return F.min(value) < F.max(value)
