"""Tests for the nine prediction jobs against pandas and a brute-force reference booster."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pytest

from lapcast.errors import NothingToTrainError
from lapcast.models.recipes import ENTRANT_RECIPES, FROM_LAPS, RECIPES, WITH_SECTORS
from lapcast.plans import predictions
from lapcast.sources.race_table import RaceTable
from tests.support import sample_data
from tests.support.brute_force import make_reference_booster
from tests.support.frames import (
    assert_row_numbers,
    assert_same_rows,
    run_reference_sql,
    to_pandas,
)
from tests.support.sample_data import make_edge_case_tables, write_tables

parametrize_recipes = pytest.mark.parametrize(
    "recipe", ENTRANT_RECIPES, ids=lambda recipe: recipe.name
)
UNTRAINABLE_RACES = {sample_data.RACE_OF_ONE, sample_data.RACE_WITHOUT_LAPS}


def test_recipes_have_expected_settings():
    settings = {
        name: (
            recipe.n_trees,
            recipe.max_depth,
            recipe.learning_rate,
            recipe.test_percent,
            recipe.seed,
        )
        + (recipe.fill_rule, recipe.session_type, recipe.history_only)
        for name, recipe in RECIPES.items()
    }
    assert settings == {
        "predict_from_laps": (100, 3, 0.1, 20, 39, "zero", "R", False),
        "predict_with_sectors": (200, 3, 0.1, 20, 38, "zero", "R", False),
        "predict_with_weather": (200, 3, 0.1, 20, 38, "zero", "R", False),
        "predict_with_season_points": (200, 3, 0.1, 20, 38, "zero", "R", False),
        "predict_with_team_form": (300, 5, 0.05, 20, 39, "zero", "R", True),
        "predict_with_clean_air": (300, 5, 0.05, 20, 38, "median", "R", False),
        "predict_from_qualifying_laps": (100, 3, 0.05, 20, 34, "median", "Q", False),
        "predict_with_position_change": (100, 3, 0.7, 30, 37, "median", "R", True),
        "predict_monotone": (300, 3, 0.9, 10, 39, "median", "R", True),
    }
    assert [" ".join(recipe.features) for recipe in RECIPES.values()] == [
        "quali_s",
        "quali_s sector1_s sector2_s sector3_s",
        "quali_s sector1_s sector2_s sector3_s wet_factor rain_prob temp_c",
        "quali_s sector1_s sector2_s sector3_s wet_factor rain_prob temp_c season_points",
        "wet_quali_sq team_score rain_prob temp_c sector_total_s season_avg_s",
        "quali_sq rain_prob temp_c team_score clean_air_s",
        "quali_s rain_prob temp_c team_score clean_air_s",
        "quali_s rain_prob temp_c team_score clean_air_s position_change",
        "quali_s rain_prob temp_c team_score clean_air_s",
    ]
    constraints = [
        (recipe.signs, recipe.ties_by_qualifying) for recipe in RECIPES.values()
    ]
    monotone = {"quali_s": 1, "team_score": -1, "clean_air_s": -1}, True
    assert constraints == [(None, False)] * 8 + [monotone]


def test_single_race_rerun_applies_rain_threshold_and_preserves_other_races(
    spark, on_odd, odd_dir, tmp_path
):
    job = predictions.predict_with_team_form
    race_id = sample_data.WET_RACE
    before = on_odd(job.__name__)
    output_dir = str(shutil.copytree(on_odd.folder(job.__name__), tmp_path / "output"))
    dry_ranking = to_pandas(
        job(spark, odd_dir, output_dir, race_ids=[race_id], rain_threshold=0.76)
    )
    dry_times = (
        run_reference_sql("entrant_features", odd_dir)
        .set_index("entry_id")
        .quali_sq.fillna(0)
    )
    assert set(dry_ranking.race_id) == {race_id} and set(dry_ranking.rain_prob) == {
        0.75
    }
    assert dry_ranking.wet_quali_sq.tolist() == pytest.approx(
        dry_times[dry_ranking.entry_id].tolist()
    )
    assert set(dry_ranking.wet_quali_sq) != set(
        before[before.race_id == race_id].wet_quali_sq
    )

    no_laps_dir = write_tables(
        tmp_path / "data", **{**make_edge_case_tables(), "laps": []}
    )
    with pytest.raises(NothingToTrainError):
        job(spark, no_laps_dir, output_dir, race_ids=[3])
    after = to_pandas(RaceTable(spark, f"{output_dir}/ranking").read())
    assert_same_rows(after[after.race_id == race_id], dry_ranking, exact=True)
    unchanged = before[~before.race_id.isin([race_id, 3])]
    assert_same_rows(after[after.race_id != race_id], unchanged, exact=True)
    skipped = to_pandas(RaceTable(spark, f"{output_dir}/skipped_races").read())
    assert set(skipped.race_id) == {*UNTRAINABLE_RACES, 3}


@parametrize_recipes
def test_features_and_labels_match_reference(recipe, on_odd, odd_dir):
    profile = run_reference_sql("driver_pace_profile", odd_dir).query(
        "session_type == @recipe.session_type"
    )
    labels = profile[["race_id", "driver"]].assign(label_s=profile.mean_lap_s)
    expected = (
        run_reference_sql("entrant_features", odd_dir)
        .drop(columns="label_s")
        .merge(labels, how="left")
    )
    expected = expected[~expected.race_id.isin(UNTRAINABLE_RACES)]
    if recipe.history_only:
        expected = expected.dropna(subset="label_s")
    feature_cols = list(recipe.features)
    fill_values = expected.groupby("race_id")[feature_cols].transform("median") * (
        recipe.fill_rule == "median"
    )
    expected = expected.assign(**expected[feature_cols].fillna(fill_values).fillna(0))

    columns = ["entry_id", "race_id", "driver", *feature_cols, "label_s"]
    assert_same_rows(on_odd(recipe.name)[columns], expected[columns])


@parametrize_recipes
def test_holdout_ranking_and_mae(recipe, on_odd):
    ranking = on_odd(recipe.name)
    assert ((ranking.role == "unlabelled") == ranking.label_s.isna()).all()
    for _, race in ranking.groupby("race_id"):
        test = race[race.role == "test"]
        assert len(test) == math.ceil(race.label_s.count() * recipe.test_percent / 100)
        errors = (test.label_s - test.predicted_s).abs()
        assert race.mae_s.to_numpy() == pytest.approx(errors.mean())

    raw_quali_times = on_odd("resolve_entrants").set_index("entry_id").quali_s
    ranking["tie"] = (
        ranking.entry_id.map(raw_quali_times) if recipe.ties_by_qualifying else 0
    )
    assert_row_numbers(ranking, "race_id", ["predicted_s", "tie", "entry_id"])


@parametrize_recipes
def test_predictions_match_reference_booster(recipe, on_odd):
    ranking = on_odd(recipe.name)
    feature_cols = list(recipe.features)
    for race_id in (
        sample_data.WET_RACE,
        sample_data.RACE_OF_TWO,
        sample_data.UNKNOWN_RACE,
    ):
        race = ranking[ranking.race_id == race_id]
        train = race[race.role == "train"]
        expected = (
            make_reference_booster(recipe)
            .fit(train[feature_cols], train.label_s)
            .predict(race[feature_cols])
        )
        assert race.predicted_s.to_numpy() == pytest.approx(expected, abs=1e-6)


@parametrize_recipes
def test_error_metrics_and_skipped_races_are_published(recipe, on_odd):
    by_race = on_odd(recipe.name).groupby("race_id", as_index=False)
    expected = by_race.agg(
        n_train=("role", lambda roles: sum(roles == "train")),
        n_test=("role", lambda roles: sum(roles == "test")),
        mae_s=("mae_s", "first"),
    )
    assert_same_rows(on_odd.table(recipe.name, "errors"), expected)
    assert set(on_odd.table(recipe.name, "skipped_races").race_id) == UNTRAINABLE_RACES


def test_lap_level_holdout_and_fit(on_odd, odd_dir):
    ranking = on_odd(FROM_LAPS.name)
    entry_laps = run_reference_sql("lap_training_rows", odd_dir)
    assert set(ranking.race_id) == set(entry_laps.race_id)
    assert (
        ranking.n_laps
        == ranking.entry_id.map(entry_laps.entry_id.value_counts()).fillna(0)
    ).all()
    assert (ranking.predicted_s.isna() == ranking.quali_s.isna()).all()
    assert_row_numbers(ranking, "race_id", ["predicted_s", "entry_id"])
    for _, race in ranking.dropna(subset="quali_s").groupby("race_id"):
        assert set(race.n_test) == {math.ceil(race.n_laps.sum() / 5)}
        assert set(race.n_train) == {race.n_train_laps.sum()}
        assert set(race.n_train + race.n_test) == {race.n_laps.sum()}
        train = race.loc[race.index.repeat(race.n_train_laps)]
        model = make_reference_booster(FROM_LAPS).fit(
            train[["quali_s"]], train.train_mean_s
        )
        assert race.predicted_s.to_numpy() == pytest.approx(
            model.predict(race[["quali_s"]])
        )


def test_lap_level_mae_uses_individual_laps(spark, tmp_path):
    lap_times_ms = [90_000, 91_000, 93_000, 97_000, 105_000]
    laps = [
        {"lap_id": n, "race_id": 1, "session_type": "R", "driver": "A", "lap_ms": ms}
        for n, ms in enumerate(lap_times_ms)
    ]
    entry = {"entry_id": 1, "race_id": 1, "driver": "A", "quali_s": 88.0}
    data_dir = write_tables(tmp_path, laps=laps, qualifying=[entry], driver_names=[])
    row = predictions.predict_from_laps(spark, data_dir).first()
    held_out_s = sum(lap_times_ms) / 1000 - 4 * row.train_mean_s
    assert (row.n_train, row.n_test) == (4, 1)
    assert row.mae_s == pytest.approx(abs(held_out_s - row.predicted_s))


def test_team_form_diagnostics(on_odd, odd_dir):
    job = "predict_with_team_form"
    ranking = on_odd(job)
    assert ranking.residual_s.equals(ranking.label_s - ranking.predicted_s)
    residuals = ranking.groupby(["race_id", "driver"], as_index=False).residual_s.mean()
    assert_same_rows(on_odd.table(job, "residuals"), residuals)
    assert_same_rows(
        on_odd.table(job, "correlations"),
        run_reference_sql("feature_correlations", odd_dir),
    )

    team_effect = on_odd.table(job, "team_effect")
    expected = run_reference_sql("entrant_features", odd_dir).merge(
        ranking[["entry_id", "predicted_s"]]
    )
    assert team_effect.team_score.isna().any()
    assert_same_rows(team_effect, expected[team_effect.columns])


def test_podium_importances_and_pace_effect_outputs(on_odd):
    job = "predict_with_position_change"
    ranking = on_odd(job)
    assert set(on_odd.table(job, "podium").entry_id) == set(
        ranking.query("position <= 3").entry_id
    )
    assert set(on_odd.table(job, "pace_effect").entry_id) == set(ranking.entry_id)
    importance_sums = (
        on_odd.table(job, "importances").groupby("race_id").importance.sum().round(9)
    )
    assert importance_sums.pop(sample_data.RACE_OF_TWO) == 0
    assert set(importance_sums) == {1}


def test_monotone_fit_respects_constraints_and_is_competitive_with_median_stumps(
    on_seasons,
):
    signs = {"quali_s": 1, "team_score": -1, "clean_air_s": -1}
    for _, race in on_seasons("predict_monotone").groupby("race_id"):
        signed_features = (race[list(signs)] * signs).to_numpy()
        predicted = race.predicted_s.to_numpy()
        dominates = (signed_features[:, None] >= signed_features[None]).all(axis=2)
        assert (predicted[:, None] >= predicted[None])[dominates].all()

        train = race[race.role == "train"]
        baseline_sse = ((train.label_s - train.label_s.mean()) ** 2).sum()
        model_gain = baseline_sse - ((train.label_s - train.predicted_s) ** 2).sum()
        for feature, sign in signs.items():
            leaves = train.label_s.groupby(train[feature] > train[feature].median())
            if (sign * np.diff(leaves.mean()) >= 0).all():
                stump_gain = (
                    baseline_sse
                    - ((train.label_s - leaves.transform("mean")) ** 2).sum()
                )
                assert model_gain >= 0.9 * stump_gain - 1e-9


def test_predictions_ignore_row_order_and_other_races_and_rerun_overwrites_output(
    spark, on_odd, odd_dir, tmp_path
):
    single_race_tables = {
        name: [row for row in reversed(rows) if row.get("race_id", 2) == 2]
        for name, rows in make_edge_case_tables().items()
        if name in ("qualifying", "driver_names", "laps")
    }
    output_dir = str(tmp_path / "output")
    predictions.predict_with_sectors(spark, odd_dir, output_dir)
    predictions.predict_with_sectors(
        spark, write_tables(tmp_path / "alone", **single_race_tables), output_dir
    )
    published = to_pandas(RaceTable(spark, f"{output_dir}/ranking").read())
    assert_same_rows(
        published, on_odd(WITH_SECTORS.name).query("race_id == 2"), exact=True
    )
    assert RaceTable(spark, f"{output_dir}/skipped_races").read().count() == 0


@pytest.mark.parametrize(
    "job", [predictions.predict_from_laps, predictions.predict_monotone]
)
def test_raises_when_no_race_is_trainable(job, spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **{**make_edge_case_tables(), "laps": []}
    )
    with pytest.raises(NothingToTrainError, match="no race has enough"):
        job(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_derived_lookups_override_manual_lookups(on_odd, odd_dir):
    ranking = on_odd("predict_with_derived_lookups")
    teams = run_reference_sql("entrant_features", odd_dir)[
        ["entry_id", "race_id", "team"]
    ]
    lookups = {
        "clean_air_s": run_reference_sql("clean_air_pace", odd_dir),
        "position_change": run_reference_sql("track_position_change", odd_dir),
        "team_score": teams.merge(
            run_reference_sql("team_scores_from_results", odd_dir)
        ),
    }
    for feature, lookup in lookups.items():
        joined = ranking.merge(
            lookup.dropna(subset=feature).rename(columns={feature: "derived"})
        )
        assert len(joined) > 10
        assert joined[feature].to_numpy() == pytest.approx(joined.derived.to_numpy())


@pytest.mark.parametrize(
    "change",
    [
        {"features": ("tyre_age",)},
        {"features": ()},
        {"n_trees": 0},
        {"learning_rate": 1.5},
        {"test_percent": 100},
        {"fill_rule": "mean"},
        {"signs": {"team_score": 1}},
        {"signs": {"quali_s": 2}},
    ],
)
def test_invalid_recipe_is_rejected(change):
    with pytest.raises(ValueError, match="needs"):
        replace(WITH_SECTORS, **change)
