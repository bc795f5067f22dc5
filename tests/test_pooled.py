"""Tests for pooled multi-race models: output rows, monotonic constraints and holdout accuracy."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lapcast.errors import NothingToTrainError
from lapcast.models.recipes import FROM_LAPS, MONOTONE
from lapcast.plans import pooled
from tests.support.brute_force import ReferenceBooster, make_reference_booster
from tests.support.frames import (
    assert_row_numbers,
    assert_same_rows,
    query,
    run_reference_sql,
    to_pandas,
)
from tests.support.sample_data import (
    RACE_WITHOUT_LAPS,
    make_edge_case_tables,
    write_tables,
)


def test_pooled_lap_model_fits_single_model_across_races(on_odd, odd_dir):
    actual = on_odd("pooled_lap_model")
    feature_cols = list(pooled.POOLED_LAP_FEATURES)
    expected = run_reference_sql("entrant_features", odd_dir).dropna(subset="quali_s")
    assert_same_rows(
        actual[["entry_id", *feature_cols]], expected[["entry_id", *feature_cols]]
    )
    assert RACE_WITHOUT_LAPS in set(actual.race_id)
    assert actual.n_laps.sum() == len(run_reference_sql("lap_training_rows", odd_dir))
    assert_row_numbers(actual, "race_id", ["predicted_s", "quali_s", "entry_id"])

    train = actual.loc[actual.index.repeat(actual.n_train_laps)]
    model = make_reference_booster(FROM_LAPS).fit(
        train[feature_cols], train.train_mean_s
    )
    assert actual.predicted_s.to_numpy() == pytest.approx(
        model.predict(actual[feature_cols])
    )


def test_pooled_lap_model_is_accurate_on_held_out_laps(on_seasons, season_dir):
    actual = on_seasons("pooled_lap_model")
    lap_times = run_reference_sql("lap_training_rows", season_dir).lap_s
    assert actual.n_train_laps.sum() / actual.n_laps.sum() == pytest.approx(
        0.8, abs=0.01
    )
    assert actual.mae_s.nunique() == 1
    assert actual.mae_s[0] < 0.7 * (lap_times - lap_times.mean()).abs().mean()


def test_exported_model_matches_accuracy_and_scores_with_plain_spark_ml(
    spark, on_seasons
):
    exported = on_seasons("export_pooled_model")
    native = on_seasons("pooled_lap_model")
    output_cols = ["predicted_s", "position", "mae_s"]
    assert_same_rows(
        exported.drop(columns=output_cols), native.drop(columns=output_cols), exact=True
    )
    assert exported.mae_s[0] == pytest.approx(native.mae_s[0], rel=0.1)

    pipeline = PipelineModel.load(
        f"{on_seasons.folder('export_pooled_model')}/pipeline"
    )
    entrants = spark.createDataFrame(
        exported[["entry_id", *pooled.POOLED_LAP_FEATURES]]
    )
    scored = to_pandas(pipeline.transform(entrants).select("entry_id", "predicted_s"))
    assert_same_rows(scored, exported[scored.columns])


def test_pooled_monotone_model(on_seasons, season_dir):
    actual = on_seasons("pooled_monotone_model")
    feature_cols = list(MONOTONE.features)
    raw_features = run_reference_sql("entrant_features", season_dir).dropna(
        subset="label_s"
    )
    columns = ["entry_id", *feature_cols, "label_s"]
    assert_same_rows(
        actual[columns],
        raw_features.fillna(raw_features[feature_cols].median())[columns],
    )
    actual["tie"] = actual.entry_id.map(raw_features.set_index("entry_id").quali_s)
    assert_row_numbers(actual, "race_id", ["predicted_s", "tie", "entry_id"])

    test = actual[actual.role == "test"]
    assert len(test) / len(actual) == pytest.approx(0.1, abs=0.03)
    assert actual.mae_s.to_numpy() == pytest.approx(
        (test.label_s - test.predicted_s).abs().mean()
    )
    assert actual.mae_s[0] < 0.5 * (test.label_s - actual.label_s.mean()).abs().mean()
    for _, weather_group in actual.groupby(["rain_prob", "temp_c"]):
        signed_features = (
            weather_group[list(MONOTONE.signs)] * MONOTONE.signs
        ).to_numpy()
        predicted = weather_group.predicted_s.to_numpy()
        dominates = (signed_features[:, None] >= signed_features[None]).all(axis=2)
        assert (predicted[:, None] >= predicted[None])[dominates].all()


def test_walk_forward_uses_only_earlier_seasons(on_odd, odd_dir):
    feature_cols = list(pooled.WALK_FORWARD_FEATURES)
    df = run_reference_sql("entrant_features", odd_dir).dropna(
        subset=["label_s", "quali_s"]
    )
    df = df.merge(query("SELECT race_id, season FROM races", odd_dir))
    df[feature_cols] = (
        df[feature_cols]
        .fillna(df.groupby("race_id")[feature_cols].transform("median"))
        .fillna(0)
    )

    actual = on_odd("walk_forward_backtest")
    assert set(actual.season) == set(df.season) - {df.season.min()}
    for season, scored in actual.groupby("season"):
        train = df[df.season < season]
        test = df[df.season == season]
        predicted = (
            ReferenceBooster(100, 0.1)
            .fit(train[feature_cols], train.label_s)
            .predict(test[feature_cols])
        )
        expected = test.assign(
            n_train=len(train),
            baseline_s=train.label_s.mean(),
            predicted_s=predicted,
            mae_s=np.abs(test.label_s - predicted).mean(),
        )
        assert_same_rows(scored, expected[scored.columns])


@pytest.mark.parametrize("job", [pooled.pooled_lap_model, pooled.pooled_monotone_model])
def test_raises_on_empty_training_set(job, spark, tmp_path):
    with pytest.raises(NothingToTrainError, match="to train on"):
        job(spark, write_tables(tmp_path, **{**make_edge_case_tables(), "laps": []}))
