"""Test that the CLI exposes every job and its options."""

import pytest

from lapcast.cli import main
from lapcast.jobs import find_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*find_jobs(), "import_sheets"} <= set(capsys.readouterr().out.split())


def test_prediction_jobs_with_races_and_requests_options(spark, odd_dir, tmp_path):
    options = ["--input", odd_dir, "--output"]
    race_args = [f"{tmp_path}/a", "--races", "2", "--rain-threshold", "0.5"]
    assert main(["predict_with_sectors", *options, *race_args]) == 0
    request_args = [
        f"{tmp_path}/b",
        "--requests",
        "2:predict_with_sectors:0.5",
        "2:predict_monotone",
    ]
    assert main(["predict_requested_races", *options, *request_args]) == 1
    assert {
        row.race_id for row in spark.read.parquet(f"{tmp_path}/a/ranking").collect()
    } == {2}


def test_selects_sessions_by_round_or_event(spark, odd_dir, tmp_path):
    options = ["--input", odd_dir, "--save", f"{tmp_path}/laps", "--sessions"]
    assert (
        main(["select_session_laps", *options, "2024:Q:3", "2023:R:Oskmorra Park"]) == 0
    )
    sessions_df = spark.read.parquet(f"{tmp_path}/laps").select(
        "race_id", "session_type"
    )
    assert set(map(tuple, sessions_df.collect())) == {(3, "Q"), (12, "Q"), (4, "R")}


def test_streaming_job_saves_result(spark, odd_dir, tmp_path):
    options = [
        "--input",
        odd_dir,
        "--output",
        f"{tmp_path}/live",
        "--save",
        f"{tmp_path}/saved",
    ]
    assert main(["stream_race_weather", *options, "--files-per-batch", "1"]) == 0
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 11


def test_invalid_input_prints_error_and_exits_nonzero(spark, odd_dir, capsys):
    assert main(["race_readiness", "--input", odd_dir, "--strict"]) == 1
    assert "Races without training rows" in capsys.readouterr().err
