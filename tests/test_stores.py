"""Tests that stored tables never lose or duplicate rows, even after an interrupted write."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from lapcast.errors import DuplicateKeyError
from lapcast.plans.timing import load_lap_store
from lapcast.sources import files, race_table
from lapcast.sources.lap_store import LapStore
from lapcast.sources.race_table import RaceTable
from lapcast.sources.sheets import SHEET_VALUE_TYPES, import_sheets, merge_sheets
from lapcast.sources.tables import Tables
from tests.support.frames import assert_same_rows, run_reference_sql, to_pandas
from tests.support.sample_data import (
    append_table_file,
    make_edge_case_tables,
    write_tables,
)


def make_notes_df(spark, notes_by_race: dict):
    values = ", ".join(
        f"({race_id}L, '{note}')" for race_id, note in notes_by_race.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS notes(race_id, note)")


def races(spark, *race_ids):
    return make_notes_df(spark, dict.fromkeys(race_ids)).select("race_id")


def read_sorted_rows(table: RaceTable) -> list:
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark, tmp_path) -> RaceTable:
    table = RaceTable(spark, str(tmp_path / "table"))
    table.overwrite(make_notes_df(spark, dict.fromkeys(range(12), "old")))
    return table


def test_replace_writes_only_new_rows_and_preserves_existing_files(
    spark, table, tmp_path
):
    before = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    table.replace(races(spark, 3), make_notes_df(spark, {3: "new"}))
    assert read_sorted_rows(table) == [
        (n, "new" if n == 3 else "old") for n in range(12)
    ]
    assert all(file.read_bytes() == content for file, content in before.items())
    new_files = set((tmp_path / "table").rglob("*.parquet")) - set(before)
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1


def test_deleting_all_races_leaves_empty_table_with_same_columns(spark, table):
    table.replace(races(spark, *range(12)), make_notes_df(spark, {0: ""}).limit(0))
    assert (read_sorted_rows(table), table.read().columns) == ([], ["race_id", "note"])


def test_changes_are_compacted_and_expired_versions_can_be_deleted(
    spark, table, monkeypatch
):
    monkeypatch.setattr(race_table, "MAX_CHANGES", 2)
    for race_id in (1, 2, 1, 3):
        table.replace(
            races(spark, race_id, race_id + 1), make_notes_df(spark, {race_id: "new"})
        )
    table.replace(
        make_notes_df(spark, {9: "old", 10: "other"}), make_notes_df(spark, {20: "new"})
    )
    assert len(table.expired()) > 4
    for expired_dir in table.expired():
        shutil.rmtree(expired_dir)
    unchanged = [(n, "old") for n in (0, 5, 6, 7, 8, 10, 11)]
    assert read_sorted_rows(table) == sorted(
        [*unchanged, (1, "new"), (3, "new"), (20, "new")]
    )


def test_interrupted_write_leaves_table_unchanged(spark, table, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(files, "commit", fail_commit)
        with pytest.raises(InterruptedError):
            table.overwrite(make_notes_df(spark, {5: "lost"}))
        with pytest.raises(InterruptedError):
            table.replace(
                races(spark, 3, 4), make_notes_df(spark, {3: "lost", 4: "lost"})
            )
    assert read_sorted_rows(table) == [(n, "old") for n in range(12)]

    table.replace(races(spark, 4), make_notes_df(spark, {4: "new"}))
    assert read_sorted_rows(table) == [
        (n, "new" if n == 4 else "old") for n in range(12)
    ]


def test_incremental_load_reads_only_new_files_and_affected_seasons(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    laps = tables.pop("laps")
    append_table_file(data_dir, "laps", [lap for lap in laps if lap["race_id"] != 2])
    load_lap_store(spark, write_tables(data_dir, **tables), str(output_dir))

    # Temporarily corrupt these files so that any attempt to read them fails.
    skipped_files = [
        *data_dir.glob("laps.parquet/*"),
        *output_dir.rglob("season=2023/*/*.parquet"),
    ]
    originals = {file: (file.read_bytes(), file.stat()) for file in skipped_files}
    for file, (content, file_stat) in originals.items():
        file.write_bytes(bytes(len(content)))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    append_table_file(
        data_dir, "laps", [lap for lap in laps if lap["race_id"] in (1, 2)]
    )
    counts = load_lap_store(spark, str(data_dir), str(output_dir))
    for file, (content, _) in originals.items():
        file.write_bytes(content)
    assert len(originals) > 1
    assert_same_rows(to_pandas(counts), run_reference_sql("load_lap_store", odd_dir))


def test_lap_store_load_is_idempotent_and_recovers_from_partial_loads(
    spark, odd_dir, tmp_path
):
    tables = Tables.from_folder(spark, odd_dir)
    store = LapStore(spark, str(tmp_path))
    store.load(
        tables.laps.where("lap_number < 4"), tables.sessions.where("race_id <> 2")
    )
    assert store.quarantined().where("race_id = 2").count() > 0
    # Simulate a load interrupted mid-commit, which leaves only some of its files.
    next((tmp_path / "area=store").rglob("*.parquet")).unlink()
    store.load(tables.laps, tables.sessions)
    stored_files = set(tmp_path.rglob("*.parquet"))
    store.load(tables.laps, tables.sessions)
    assert set(tmp_path.rglob("*.parquet")) == stored_files

    seasons = to_pandas(tables.sessions.select("race_id", "session_type", "season"))
    laps = to_pandas(tables.laps).drop_duplicates().merge(seasons, how="left")
    assert_same_rows(
        to_pandas(store.laps())[laps.columns], laps.dropna(subset="season")
    )
    assert sorted(to_pandas(store.quarantined()).lap_id) == sorted(
        laps[laps.season.isna()].lap_id
    )
    assert (tmp_path / "area=store" / "season=2024" / "type=R").is_dir()
    for session_type in ("R", ""):
        expected = laps[(laps.season == 2024) & (laps.session_type == session_type)]
        assert store.session(2024, session_type).count() == len(expected) > 0


def write_sheets(sheets_dir, **records: str) -> str:
    for name in SHEET_VALUE_TYPES:
        text = "race_id,driver,value\n" + records.get(name, "")
        (sheets_dir / f"{name}.csv").write_bytes(text.encode())
    return str(sheets_dir)


def test_sheet_import_preserves_text_and_nulls_only_non_finite_numbers(spark, tmp_path):
    sheets_dir = write_sheets(
        tmp_path,
        team='1,A," Écurie, ""B""\nTwo "\n1,a,""\n1,"",C:\\x\n2," A","a\r\nb"\n',
        wet_factor="1,A,0.9751960000000001\n1,a,NaN\n3,B,-Infinity\n",
        season_points="1,A,-7\n",
    )
    import_sheets(spark, sheets_dir, str(tmp_path))
    rows = Tables.from_folder(spark, str(tmp_path)).driver_attrs.collect()
    assert sorted(row[:5] for row in rows) == [
        (1, "", "C:\\x", None, None),
        (1, "A", ' Écurie, "B"\nTwo ', 0.9751960000000001, -7),
        (1, "a", "", None, None),
        (2, " A", "a\r\nb", None, None),
        (3, "B", None, None, None),
    ]
    assert len(rows[0]) == 2 + len(SHEET_VALUE_TYPES)


def test_duplicate_key_in_sheet_is_rejected(spark, tmp_path):
    sheets_dir = write_sheets(
        tmp_path, team="1,A,Ash\n", clean_air_s="1,A,90.5\n2,A,91\n1,A,90.5\n"
    )
    with pytest.raises(
        DuplicateKeyError, match="'clean_air_s' lists driver 'A' .* race 1"
    ):
        merge_sheets(spark, sheets_dir)
