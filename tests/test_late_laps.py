"""Test that applying late-arriving batches is idempotent and matches a full rebuild."""

import shutil

import pytest
from pyspark.sql.functions import col

from lapcast.plans import late_laps
from lapcast.sources import files
from lapcast.sources.race_table import RaceTable
from lapcast.sources.tables import Tables
from tests.support.frames import assert_same_rows, run_reference_sql, to_pandas


def test_upsert_counts_interrupted_or_extended_batches_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    laps_df = Tables.from_folder(spark, odd_dir).laps
    profile_table = RaceTable(spark, str(tmp_path / "p"))
    on_time_df, monday_df, tuesday_df = (
        laps_df.where(col("lap_id") % 3 == n) for n in range(3)
    )
    late_laps.write_profile(profile_table, on_time_df)
    late_laps.upsert_late_batch(
        profile_table, monday_df.where("lap_number < 4"), "monday"
    )

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "commit", fail_commit)
        late_laps.upsert_late_batch(profile_table, tuesday_df, "tuesday")
    late_laps.upsert_late_batch(profile_table, tuesday_df, "tuesday")
    late_laps.upsert_late_batch(profile_table, monday_df, "monday")

    expected = run_reference_sql("driver_pace_profile", odd_dir)
    assert_same_rows(to_pandas(profile_table.read())[expected.columns], expected)


def test_refreshed_ranking_matches_full_rebuild(on_odd, odd_dir):
    late_df = run_reference_sql("merge_late_laps", odd_dir).query(
        "session_type == 'R' and n_late > 0"
    )
    actual = on_odd("refresh_changed_races")
    rebuilt_df = on_odd("predict_with_sectors")
    expected = rebuilt_df.assign(refreshed=rebuilt_df.race_id.isin(late_df.race_id))
    assert set(expected.refreshed) == {True, False}
    assert_same_rows(actual, expected[actual.columns], exact=True)


def test_refresh_is_idempotent(spark, on_odd, odd_dir, tmp_path):
    output_dir = shutil.copytree(
        on_odd.folder("refresh_changed_races"), tmp_path / "copy"
    )
    tables = Tables.from_folder(spark, odd_dir)
    ranking_table = RaceTable(spark, f"{output_dir}/ranking")
    late_laps.refresh_rankings(ranking_table, tables, tables.laps.where("race_id = 7"))
    assert_same_rows(
        to_pandas(ranking_table.read()), on_odd("refresh_changed_races"), exact=True
    )
