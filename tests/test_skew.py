"""Tests that skewed groups are range-partitioned and match plain window function results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from lapcast.jobs import find_jobs
from lapcast.operators import skew
from lapcast.operators.skew import (
    Groups,
    HybridGroups,
    RangePartitionedGroups,
    join_lookup,
    make_race_filter,
)
from lapcast.session import MAX_GROUP_ROWS_KEY
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.sample_data import write_tables


@pytest.fixture(scope="module")
def lopsided() -> pd.DataFrame:
    """Return skewed data with two large groups (one with a null key) and several small ones."""
    rng = np.random.default_rng(5)
    keys = ["hot"] * 300 + [None] * 101 + list("abc") * 10 + ["lone"]
    df = pd.DataFrame({"key": keys, "id": rng.permutation(len(keys))})
    df["value"] = rng.choice([1.0, 2.0, 3.0, 10.0, *rng.random(9), np.nan], len(keys))
    return df.sort_values(["value", "id"], ascending=[True, False], ignore_index=True)


@pytest.fixture(params=[10_000, 50], ids=["windows", "slices"])
def measured(request, spark, lopsided, with_settings):
    df = spark.createDataFrame(lopsided).replace(float("nan"), None).repartition(3)
    with with_settings({MAX_GROUP_ROWS_KEY: request.param}):
        groups = Groups.measure(df, "key")
    assert isinstance(groups, HybridGroups) == (request.param == 50)
    return df, groups, [asc_nulls_last("value"), desc("id")]


def test_positions_and_running_sums(measured, lopsided):
    df, groups, order_by = measured
    actual = groups.with_running_sums(
        groups.with_position(df, order_by), order_by, ids=col("id")
    )
    by_key = lopsided.groupby("key", dropna=False)
    expected = lopsided.assign(
        position=by_key.cumcount() + 1, ids=by_key["id"].cumsum()
    )
    assert_same_rows(to_pandas(actual), expected)


@pytest.mark.parametrize("n", [0, 7, 60, 1000])
def test_with_lowest_flags_exact_rows_despite_ties_and_nulls(measured, n):
    df, groups, _ = measured
    sample_hash = when(col("value").isNotNull(), xxhash64(col("id") % 50))
    df = df.withColumns({"lot": sample_hash, "n": lit(n)})
    flagged = groups.with_lowest(df, "lot", ["id"], "n", "mark").collect()
    assert len(flagged) == df.count()
    assert all(row.mark is None for row in flagged if row.lot is None)
    for key in {row.key for row in flagged}:
        candidates = [row for row in flagged if row.key == key and row.lot is not None]
        flags = [
            row.mark for row in sorted(candidates, key=lambda row: (row.lot, row.id))
        ]
        assert flags == [rank < n for rank in range(len(candidates))]


@pytest.mark.parametrize("n_lots, most_sorted", [(4000, 100), (1, 4000)])
def test_with_lowest_sorts_only_rows_near_cutoff(
    spark, with_settings, monkeypatch, n_lots, most_sorted
):
    df = spark.range(4000).selectExpr(
        "1 AS key", f"xxhash64(id % {n_lots}) AS lot", "800 AS n"
    )
    sort_sizes = []
    for groups_cls in (Groups, RangePartitionedGroups):

        def spy_row_number(
            groups, subset_df, *args, original=groups_cls.with_row_number
        ):
            sort_sizes.append((type(groups), subset_df.count()))
            return original(groups, subset_df, *args)

        monkeypatch.setattr(groups_cls, "with_row_number", spy_row_number)
    with with_settings({MAX_GROUP_ROWS_KEY: 100}):
        flagged = Groups.measure(df, "key").with_lowest(df, "lot", [], "n", "mark")
    assert dict(flagged.groupBy("mark").count().collect()) == {True: 800, False: 3200}
    assert sum(size for _, size in sort_sizes) <= most_sorted
    assert all(size <= 100 for groups_cls, size in sort_sizes if groups_cls is Groups)


def test_lag_values_cross_partition_boundaries(measured, lopsided):
    df, groups, order_by = measured
    ids = lopsided.groupby("key", dropna=False)["id"]
    actual = groups.with_previous(df, order_by, "id", "one", "two")
    assert_same_rows(
        to_pandas(actual), lopsided.assign(one=ids.shift(1), two=ids.shift(2))
    )


def test_totals_and_medians(measured, lopsided):
    df, groups, _ = measured
    values = array("value", "id", lit(None)).cast("array<double>")
    actual = groups.with_medians(
        groups.with_totals(df, n=count("value")), values, 3, "m"
    )
    actual = actual.select("id", "n", *[col("m")[i].alias(f"m{i}") for i in range(3)])
    by_key = lopsided.groupby("key", dropna=False)
    expected = lopsided[["id"]].assign(
        n=by_key["value"].transform("count"),
        m0=by_key["value"].transform("median"),
        m1=by_key["id"].transform("median"),
        m2=np.nan,
    )
    assert_same_rows(to_pandas(actual), expected)


def test_identical_rows_are_distributed_across_partitions(spark, with_settings):
    duplicates = (
        spark.range(4000)
        .select(lit(1).alias("key"), lit(7).alias("value"))
        .repartition(3)
    )
    with with_settings({MAX_GROUP_ROWS_KEY: 100}):
        numbered = Groups.measure(duplicates, "key").with_position(
            duplicates, ["value"]
        )
        result = to_pandas(numbered.withColumn("task", spark_partition_id()))
    assert sorted(result.position) == list(range(1, 4001))
    assert result.task.value_counts().max() < 250


def test_positions_when_groups_exceed_in_list_and_broadcast_limits(
    spark, lopsided, with_settings, monkeypatch
):
    monkeypatch.setattr(skew, "_MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(skew, "_MAX_SLICES", 6)
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 2)
    df = spark.createDataFrame(lopsided[["key", "id"]])
    with with_settings({MAX_GROUP_ROWS_KEY: 50}):
        actual = Groups.measure(df, "key").with_position(df, ["id"])
    positions = lopsided.groupby("key", dropna=False)["id"].rank().astype(int)
    assert_same_rows(
        to_pandas(actual), lopsided[["key", "id"]].assign(position=positions)
    )


@pytest.mark.parametrize("most_listed", [2, 100])
def test_race_filter_returns_same_rows_above_and_below_in_list_limit(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(skew, "_MAX_LISTED_KEYS", most_listed)
    df = spark.range(20).select("id", (col("id") % 10).alias("race_id"))
    filtered = make_race_filter(df.where("race_id < 3"))(df)
    assert sorted(map(tuple, filtered.collect())) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (10, 0),
        (11, 1),
        (12, 2),
    ]


def test_join_keys_match_across_numeric_widths(spark):
    df = spark.sql("SELECT 7L AS race_id, -0.0D AS time")
    lookup = spark.sql("SELECT 7 AS race_id, 0.0F AS time, 'found' AS note")
    assert join_lookup(df, lookup, ["race_id", "time"]).first().note == "found"


def test_skew_join_splits_hot_key_joined_to_own_aggregate(spark, with_settings):
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "if(id % 10 = 0, id % 999, 1) AS race_id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with with_settings(skew_join_conf):
        joined = join_lookup(df, df.groupBy("race_id").count(), ["race_id"])
        aggregated = joined.groupBy("race_id").agg(F.sum(col("id") * col("count")))
        aggregated.collect()
    assert "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        ("predict_from_laps", 30),
        ("predict_monotone", 30),
        ("configured_features", 30),
        ("qualifying_line_baseline", 30),
        ("driver_points_before_race", 30),
        ("backtest_qualifying_order", 30),
        ("stream_qualifying_order", 30),
        ("track_neutral_pace", 50),
        ("stratified_lap_split", 8),
        ("forecast_revisions", 2),
        ("season_pace_trend", 2),
        ("team_scores_from_results", 4),
    ],
)
def test_job_output_is_unchanged_when_large_groups_are_range_partitioned(
    job, limit, spark, odd_dir, on_odd, with_settings
):
    expected = on_odd(job)
    with with_settings({MAX_GROUP_ROWS_KEY: limit}):
        assert_same_rows(to_pandas(find_jobs()[job](spark, odd_dir)), expected)


@pytest.mark.parametrize("n_in_large_group", [0, 300])
def test_deduplication_partition_count_scales_with_row_count(
    spark, with_settings, monkeypatch, n_in_large_group
):
    monkeypatch.setattr("lapcast.operators.skew.ROWS_PER_TASK", 500)
    df = spark.range(-n_in_large_group, 8000).selectExpr(
        "id", "IF(id < 0, -1, id div 4) AS key"
    )
    with with_settings({MAX_GROUP_ROWS_KEY: 100}):
        deduplicated = Groups.measure(df, "key").apply(
            df, lambda subset_df, groups: groups.distinct(subset_df)
        )
    partition_counts = deduplicated.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 8000 + n_in_large_group
    assert max(row["count"] for row in partition_counts) < 1000


def test_deduplication_partition_count_scales_with_group_size(spark, with_settings):
    df = spark.range(10_000).selectExpr("id % 8000 AS id", "0 AS key")
    with with_settings({MAX_GROUP_ROWS_KEY: 500}):
        deduplicated = Groups.measure(df, "key").apply(
            df, lambda subset_df, groups: groups.distinct(subset_df)
        )
    partition_counts = deduplicated.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) <= 500


@pytest.mark.parametrize(
    ("job", "laps_in_row"),
    [
        ("stint_degradation", "n_laps"),
        ("stratified_lap_split", "1"),
    ],
)
def test_partition_size_stays_bounded_as_lap_count_grows(
    job, laps_in_row, spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500, raising=False)
    base_lap = {"session_type": "R", "driver": "AAA", "lap_ms": 90_000}
    laps = [
        {**base_lap, "lap_id": n, "race_id": n // 4, "lap_number": n % 4 + 1}
        for n in range(8000)
    ]
    df = find_jobs()[job](spark, write_tables(tmp_path, laps=laps))
    laps_per_partition = df.groupBy(spark_partition_id()).agg(F.sum(expr(laps_in_row)))
    partition_sizes = [n_laps for _, n_laps in laps_per_partition.collect()]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1000
