"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from lapcast.jobs import find_jobs
from lapcast.models.lap_models import predict_lap_times, with_train_lap_stats
from lapcast.operators.entrants import get_resolved_entries, join_race_laps
from lapcast.operators.features import FEATURES, build_feature_table
from lapcast.operators.results import compute_ranking_accuracy
from lapcast.operators.settings import validate_settings, build_configured_features
from lapcast.operators.skew import Groups, make_race_filter
from lapcast.operators.weather import get_weather_by_race
from lapcast.sources.tables import Tables


@pytest.fixture
def plan_of(capsys, with_settings):
    def get_physical_plan(df) -> str:
        with with_settings({"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def find_broadcast_keys(plan: str) -> set[str]:
    keys = " ".join(re.findall(r"BroadcastHashJoin \[(.*?)\]", plan))
    return set(re.findall(r"(\w+)#", keys)) - {"_key_hash"}


@pytest.mark.parametrize(
    "job",
    [
        "entrant_features",
        "configured_features",
        "feature_correlations",
        "race_readiness",
        "lap_integrity_report",
        "clean_air_pace",
        "wet_performance_factors",
        "recency_weighted_history",
        "approx_distinct_drivers",
        "approx_lap_quantiles",
    ],
)
def test_plan_scans_laps_once_without_python_udfs_cross_joins_or_single_partition(
    job, spark, odd_dir, plan_of
):
    plan = plan_of(find_jobs()[job](spark, odd_dir))
    assert len(find_table_scans(plan, "laps")) == 1
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_features_join_only_required_lookups_and_push_down_filters(
    spark, odd_dir, plan_of
):
    plan = plan_of(
        build_feature_table(
            Tables.from_folder(spark, odd_dir), ["quali_s", "sector1_s"]
        )
    )
    (laps_scan,) = find_table_scans(plan, "laps")
    assert (
        "EqualTo(session_type,R)" in laps_scan and "IsNotNull(sector3_ms)" in laps_scan
    )
    assert "ended_at" not in laps_scan and "lap_id" not in laps_scan
    assert plan.count("FileScan") == 3


def test_features_broadcast_only_race_level_tables(spark, odd_dir, plan_of):
    df = build_feature_table(Tables.from_folder(spark, odd_dir), FEATURES)
    assert df.collect()
    assert find_broadcast_keys(plan_of(df)) == {"race_id", "fetch_id"}


def test_backtest_does_not_broadcast_predictions_or_results(spark, odd_dir, plan_of):
    tables = Tables.from_folder(spark, odd_dir)
    df = compute_ranking_accuracy(tables.qualifying, "quali_s", tables.race_results)
    assert df.collect()
    assert not find_broadcast_keys(plan_of(df))


def test_entry_lap_stats_are_not_broadcast(spark, plan_of):
    entries = spark.range(50).toDF("entry_id")
    lap_stats = entries.selectExpr(
        "*", "bigint(NULL) AS test_ms", "2L AS n", "180000L AS sum_ms"
    )
    df = with_train_lap_stats(entries, lap_stats)
    assert [row.train_mean_s for row in df.collect()] == [90.0] * 50
    assert not find_broadcast_keys(plan_of(df))


def test_laps_are_not_broadcast_when_joined_to_entries(spark, odd_dir, plan_of):
    tables = Tables.from_folder(spark, odd_dir)
    df = join_race_laps(get_resolved_entries(tables), tables.laps)
    assert df.collect()
    assert not find_broadcast_keys(plan_of(df))


def test_lap_model_predictions_are_not_broadcast(spark, odd_dir, plan_of):
    tables = Tables.from_folder(spark, odd_dir)
    df = predict_lap_times(get_resolved_entries(tables), tables.laps).ranking
    assert df.collect()
    assert find_broadcast_keys(plan_of(df)) <= {"race_id"}


def test_forecast_payloads_are_not_broadcast(spark, odd_dir, plan_of):
    tables = Tables.from_folder(spark, odd_dir)
    df = get_weather_by_race(tables.races, tables.forecasts)
    assert len(df.collect()) == tables.races.count()
    assert find_broadcast_keys(plan_of(df)) == {"fetch_id"}


def test_small_race_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    tables = Tables.from_folder(spark, odd_dir)
    filtered_tables = tables.narrowed(
        make_race_filter(tables.races.where("race_id < 3"))
    )
    assert (
        "In(race_id, [1,2])"
        in find_table_scans(plan_of(filtered_tables.laps), "laps")[0]
    )


def test_traffic_detection_avoids_window_functions(spark, odd_dir, plan_of):
    assert "Window" not in plan_of(find_jobs()["clean_air_pace"](spark, odd_dir))


@pytest.mark.parametrize(
    "job", ["forecast_slots", "race_weather", "forecast_revisions", "entrant_features"]
)
def test_forecast_payload_is_parsed_once(job, spark, odd_dir, plan_of):
    assert plan_of(find_jobs()[job](spark, odd_dir)).count("from_json(ArrayType") == 1


def test_model_settings_feature_lists_are_not_broadcast(spark, odd_dir, plan_of):
    tables = Tables.from_folder(spark, odd_dir)
    df = build_configured_features(
        tables, validate_settings(tables.model_settings), Groups(("race_id",))
    )
    baseline_plan = plan_of(build_feature_table(tables, FEATURES))
    assert plan_of(df).count("BroadcastHashJoin") == baseline_plan.count(
        "BroadcastHashJoin"
    )
