"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from lapcast.jobs import find_jobs
from lapcast.sources.files import COMMIT_MARKER
from lapcast.streaming import live_table, live_timing
from lapcast.streaming.live_table import LiveTable
from lapcast.streaming.runner import Schedule
from tests.support.frames import assert_same_rows, query, run_reference_sql, to_pandas
from tests.support.sample_data import (
    append_table_file,
    make_edge_case_tables,
    write_tables,
)

STREAMED_TABLES = {
    "stream_clean_laps": ["laps"],
    "stream_pace_profile": ["laps"],
    "stream_pace_windows": ["laps"],
    "stream_qualifying_order": ["laps"],
    "stream_race_weather": ["forecasts"],
    "stream_wet_qualifying": ["qualifying", "forecasts"],
}


def run_with_batch_replay(spark, job: str, streamed_tables: list[str], tmp_path):
    """Run on a third of the shuffled rows, delete the commit log to force a replay, then run on the rest."""
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    streamed_rows = {name: tables.pop(name) for name in streamed_tables}
    write_tables(data_dir, **tables)
    for rows in streamed_rows.values():
        random.Random(3).shuffle(rows)

    def append_and_run(*chunk_indices: int):
        for name, rows in streamed_rows.items():
            for chunk_index in chunk_indices:
                append_table_file(data_dir, name, rows[chunk_index::3])
        return find_jobs()[job](
            spark, str(data_dir), str(output_dir), Schedule(files_per_batch=1)
        )

    append_and_run(0)
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    return to_pandas(append_and_run(1, 2))


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_result_is_invariant_to_batching_arrival_order_and_replay(
    job, spark, odd_dir, tmp_path
):
    incremental_df = run_with_batch_replay(spark, job, STREAMED_TABLES[job], tmp_path)
    assert_same_rows(incremental_df, run_reference_sql(job, odd_dir))


def test_each_lap_is_either_clean_or_quarantined(spark, on_odd, odd_dir):
    stored_df = to_pandas(
        spark.read.parquet(f"{on_odd.folder('stream_clean_laps')}/laps")
    )
    assert set(stored_df.outcome) == {"clean", "quarantine"}
    assert sorted(stored_df.lap_id) == sorted(set(query("FROM laps", odd_dir).lap_id))


def test_lap_batch_reads_only_matching_id_range_partitions(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_timing, "IDS_PER_RANGE", 500)
    laps = make_edge_case_tables()["laps"]
    job_args = (spark, str(tmp_path), str(tmp_path / "output"))
    append_table_file(tmp_path, "laps", [lap for lap in laps if lap["lap_id"] < 1200])
    live_timing.stream_clean_laps(*job_args)

    # Temporarily corrupt the partition that should be pruned, so that any read of it fails.
    partition_backup = {
        file: file.read_bytes() for file in tmp_path.rglob("id_range=1/*.parquet")
    }
    for file, original_bytes in partition_backup.items():
        file.write_bytes(bytes(len(original_bytes)))
    append_table_file(
        tmp_path, "laps", [lap for lap in laps if not 10 < lap["lap_id"] < 1100]
    )
    clean_df = live_timing.stream_clean_laps(*job_args)
    for file, original_bytes in partition_backup.items():
        file.write_bytes(original_bytes)
    assert partition_backup
    assert_same_rows(
        to_pandas(clean_df), run_reference_sql("stream_clean_laps", odd_dir)
    )


def test_streaming_scores_match_batch_scores(spark, on_odd, odd_dir, tmp_path):
    batch_df = on_odd("predict_from_laps")
    scores_df = batch_df.dropna(subset="predicted_s")[
        ["entry_id", "predicted_s", "position"]
    ]
    expected_df = run_reference_sql("resolve_entrants", odd_dir).merge(
        scores_df, how="left"
    )
    unscored_conditions = [
        ~expected_df.race_id.isin(batch_df.race_id),
        expected_df.quali_s.isna(),
    ]
    expected_df["status"] = np.select(
        unscored_conditions, ["no_model", "no_time"], "scored"
    )

    single_run_df = on_odd("stream_score_entries")
    assert single_run_df.status.nunique() == 3
    assert_same_rows(single_run_df, expected_df[single_run_df.columns], exact=True)
    models_dir = f"{on_odd.folder('stream_score_entries')}/models"
    shutil.copytree(models_dir, tmp_path / "output" / "models")
    incremental_df = run_with_batch_replay(
        spark, "stream_score_entries", ["qualifying"], tmp_path
    )
    assert_same_rows(incremental_df, single_run_df, exact=True)


def test_entry_is_written_immediately_and_updated_by_late_forecast(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    forecasts = tables.pop("forecasts")
    job_args = spark, write_tables(data_dir, **tables), str(tmp_path / "output")
    job = find_jobs()["stream_wet_qualifying"]

    initial_df = to_pandas(job(*job_args))
    assert len(initial_df) == len(tables["qualifying"]) and set(
        initial_df.rain_prob
    ) == {0}
    append_table_file(data_dir, "forecasts", forecasts)
    assert_same_rows(
        to_pandas(job(*job_args)), run_reference_sql("stream_wet_qualifying", odd_dir)
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, odd_dir, tmp_path
):
    laps = make_edge_case_tables()["laps"]
    job = find_jobs()["stream_pace_profile"]
    append_table_file(tmp_path, "laps", laps[::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, str(tmp_path), f"{tmp_path}/out", Schedule("1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            stream.processAllAvailable()
            append_table_file(tmp_path, "laps", laps[1::2])
            while sum(
                progress.numInputRows for progress in stream.recentProgress
            ) < len(laps):
                stream.processAllAvailable()
        finally:
            stream.stop()
    assert_same_rows(
        to_pandas(future.result()), run_reference_sql("stream_pace_profile", odd_dir)
    )


@pytest.mark.parametrize("job", ["stream_clean_laps", "stream_pace_profile"])
def test_stream_without_input_files_returns_no_rows(job, spark, tmp_path):
    (tmp_path / "laps.parquet").mkdir()
    assert find_jobs()[job](spark, str(tmp_path), str(tmp_path / "output")).count() == 0


def test_live_table_does_not_depend_on_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_table, "SNAPSHOT_EVERY", 3)
    table = LiveTable(spark, str(tmp_path), "race_id bigint, seen int", ["race_id"])
    for batch_id in range(6):
        updates_df = spark.range(batch_id, batch_id + 2)
        table.upsert(
            updates_df.selectExpr("id AS race_id", f"{batch_id} AS seen"), batch_id
        )
    assert table.expired() == [f"{tmp_path}/batch={n}" for n in range(3)]
    for batch_dir in table.expired():
        shutil.rmtree(batch_dir)
    (tmp_path / "batch=5" / COMMIT_MARKER).unlink()
    assert sorted(map(tuple, table.read().collect())) == [
        (n, min(n, 4)) for n in range(6)
    ]
