"""Tests that race requests match their recipe's job output and leave other races unchanged."""

import pandas as pd
import pytest

from lapcast.plans.predictions import EXTRA_OUTPUTS
from lapcast.plans.requests import RaceRequest, predict_requested_races
from lapcast.sources.race_table import RaceTable
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.sample_data import make_edge_case_tables, write_tables

FIRST_RUN_JOBS = {
    1: "predict_with_team_form",
    2: "predict_from_laps",
    3: "predict_monotone",
    4: "predict_from_qualifying_laps",
    5: "predict_monotone",
    9: "predict_with_sectors",
    12: "predict_from_laps",
}
PREDICTION_COLUMNS = [
    "entry_id",
    "race_id",
    "driver",
    "predicted_s",
    "position",
    "mae_s",
]


def test_rerun_replaces_all_outputs_for_requested_races_only(
    spark, on_odd, odd_dir, tmp_path
):
    def run_requests(*requests: RaceRequest) -> pd.DataFrame:
        return to_pandas(
            predict_requested_races(spark, odd_dir, requests, str(tmp_path))
        )

    def read_output(name: str) -> pd.DataFrame:
        return to_pandas(RaceTable(spark, f"{tmp_path}/{name}").read())

    first_run = run_requests(
        *[RaceRequest(*request) for request in FIRST_RUN_JOBS.items()]
    )
    job_outputs = [
        on_odd(job).query(f"race_id == {race_id}")
        for race_id, job in FIRST_RUN_JOBS.items()
    ]
    assert_same_rows(
        first_run[PREDICTION_COLUMNS],
        pd.concat([df[PREDICTION_COLUMNS] for df in job_outputs]),
        exact=True,
    )
    raw_features = on_odd("entrant_features").set_index("entry_id")
    assert first_run.wet_quali_s.equals(
        first_run.entry_id.map(raw_features.wet_quali_s)
    )
    reasons = dict(read_output("omitted")[["race_id", "reason"]].to_numpy())
    assert reasons == {9: "too_little_history", 12: "no_entries"}

    second_run = run_requests(
        RaceRequest(1, FIRST_RUN_JOBS[1], 0.25),
        RaceRequest(3, "predict_with_clean_air"),
    )
    other_races_filter = "race_id not in (1, 3)"
    assert_same_rows(
        second_run.query(other_races_filter),
        first_run.query(other_races_filter),
        exact=True,
    )
    wet_race = second_run[second_run.race_id == 1]
    assert set(zip(wet_race.run_no, wet_race.rain_threshold)) == {(2, 0.25)}
    assert wet_race.wet_quali_s.equals(
        wet_race.entry_id.map(raw_features.quali_s * raw_features.wet_factor)
    )
    assert {name: set(read_output(name).race_id) for name in EXTRA_OUTPUTS} == {
        "podium": {4, 5},
        "importances": {1, 4, 5},
        "residuals": {1},
        "pace_effect": {3, 4},
        "team_effect": {1},
        "correlations": {1},
    }


def test_single_failed_request_removes_previous_predictions(spark, odd_dir, tmp_path):
    requests = [RaceRequest(2, "predict_with_sectors")]
    output_dir = str(tmp_path / "output")
    assert predict_requested_races(spark, odd_dir, requests, output_dir).count() > 0
    no_laps_dir = write_tables(
        tmp_path / "data", **{**make_edge_case_tables(), "laps": []}
    )
    assert (
        predict_requested_races(spark, no_laps_dir, requests, output_dir).count() == 0
    )
    assert (
        RaceTable(spark, f"{output_dir}/omitted").read().first().reason
        == "too_little_history"
    )


def test_unknown_recipe_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="predict_monotone"):
        predict_requested_races(spark, odd_dir, [RaceRequest(1, "guess")])
