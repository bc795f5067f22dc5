"""Tests for exact and approximate random split sizes and for sketch error bounds."""

import numpy as np
import pytest

from lapcast.functions.draws import ceil_percent_of
from lapcast.plans.timing import approx_lap_holdout, stratified_lap_split
from tests.support.frames import assert_same_rows, query, run_reference_sql, to_pandas
from tests.support.sample_data import make_edge_case_tables, write_tables

TIMED_RACE_LAPS_SQL = """
    SELECT DISTINCT lap_id, race_id, driver, lap_ms / 1000 AS lap_s, lap_number FROM laps
    WHERE session_type = 'R' AND driver IS NOT NULL AND lap_ms IS NOT NULL"""


def test_ceil_percent_of_avoids_floating_point_error(spark):
    counts = spark.sql(
        "SELECT * FROM VALUES (13L, 10), (13L, 30), (1L, 20), (100L, 7), (10L, 30)"
    )
    actual = counts.select(ceil_percent_of(counts.col1, counts.col2))
    assert [row[0] for row in actual.collect()] == [2, 4, 1, 7, 3]


def test_entrant_holdouts_are_exact_and_independent_of_entry_order(
    on_seasons, season_dir
):
    split = on_seasons("holdout_split")
    labelled = run_reference_sql("entrant_features", season_dir).dropna(
        subset="label_s"
    )
    assert sorted(split.entry_id) == sorted(labelled.entry_id.repeat(3))
    strata = split.groupby(["race_id", "test_percent"])
    assert (split.n_rows == strata.is_test.transform("size")).all()
    assert (split.n_test == strata.is_test.transform("sum")).all()
    assert (split.n_test == -(-split.n_rows * split.test_percent // 100)).all()
    assert abs(split.is_test.corr(strata.entry_id.rank(pct=True))) < 0.06


def test_stratified_split_holds_out_20_percent_of_distinct_laps_per_driver(
    on_seasons, season_dir
):
    laps = query(TIMED_RACE_LAPS_SQL, season_dir)
    split = on_seasons("stratified_lap_split").merge(laps, how="outer", validate="1:1")
    strata = split.groupby(["race_id", "driver"])
    assert len(split) == len(laps)
    assert (split.n_laps == strata.is_test.transform("size")).all()
    assert (split.n_test == strata.is_test.transform("sum")).all()
    assert (split.n_test == -(-split.n_laps // 5)).all()
    assert abs(split.is_test.corr(strata.lap_number.rank(pct=True))) < 0.03


def test_approximate_holdout_samples_about_20_percent_per_race(on_seasons, season_dir):
    split = on_seasons("approx_lap_holdout")
    laps = query(TIMED_RACE_LAPS_SQL, season_dir)
    assert_same_rows(split.drop(columns="is_test"), laps.drop(columns="lap_number"))
    for test_flags in [
        split.is_test,
        *(race.is_test for _, race in split.groupby("race_id")),
    ]:
        assert abs(test_flags.sum() - 0.2 * len(test_flags)) <= 3 * np.sqrt(
            len(test_flags)
        )


@pytest.mark.parametrize(
    ("job", "keeps"),
    [
        (approx_lap_holdout, lambda lap: lap["lap_number"] <= 3),
        (stratified_lap_split, lambda lap: lap["driver"] == "D01"),
    ],
)
def test_splits_are_stable_when_laps_are_removed_duplicated_and_reordered(
    job, keeps, spark, on_odd, tmp_path
):
    laps = [lap for lap in reversed(make_edge_case_tables()["laps"]) if keeps(lap)] * 2
    actual = to_pandas(job(spark, write_tables(tmp_path, laps=laps)))
    baseline = on_odd(job.__name__)
    assert len(actual) > 20
    assert_same_rows(actual, baseline[baseline.lap_id.isin(actual.lap_id)])


def assert_near_quantile(values, estimate: float, quantile: float) -> None:
    assert (values < estimate).mean() <= quantile + 0.01
    assert (values <= estimate).mean() >= quantile - 0.01


def test_lap_quantiles(on_seasons, season_dir):
    laps = query(
        "FROM laps JOIN races USING (race_id) WHERE lap_ms IS NOT NULL", season_dir
    )
    grouped_times = (laps.lap_ms / 1000).groupby([laps.event_name, laps.session_type])
    actual = on_seasons("approx_lap_quantiles")
    assert len(actual) == grouped_times.ngroups
    for row in actual.itertuples():
        values = grouped_times.get_group((row.event_name, row.session_type))
        assert (row.n_laps, row.mean_lap_s) == (
            len(values),
            pytest.approx(values.mean()),
        )
        for estimate, quantile in (
            (row.p10_s, 0.1),
            (row.p50_s, 0.5),
            (row.p90_s, 0.9),
        ):
            assert_near_quantile(values, estimate, quantile)


def test_feature_medians(on_seasons, season_dir):
    seasons = query("SELECT race_id, season FROM races", season_dir)
    features = run_reference_sql("entrant_features", season_dir).merge(seasons)
    actual = on_seasons("approx_feature_medians")
    assert len(actual) == 5 * features.season.nunique()
    for row in actual.itertuples():
        values = features.loc[features.season == row.season, row.feature].dropna()
        assert row.n_values == len(values)
        assert_near_quantile(values.round(9), round(row.fill_value, 9), 0.5)


def test_distinct_drivers(on_seasons, season_dir):
    laps = run_reference_sql("clean_laps", season_dir).merge(
        query("FROM races", season_dir)
    )
    laps = laps.assign(season=laps.season.astype(str), track=laps.event_name, all="all")
    actual = on_seasons("approx_distinct_drivers")
    assert len(actual) == laps[["season", "track", "all"]].nunique().sum()
    for row in actual.itertuples():
        in_scope = laps[laps[row.scope] == row.scope_value]
        assert row.n_laps == len(in_scope)
        n_drivers = in_scope.groupby(["series_id", "driver"]).ngroups
        assert row.approx_drivers == pytest.approx(n_drivers, rel=0.05, abs=2)
