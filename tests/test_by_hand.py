"""Check hand-computed results on small synthetic inputs for jobs otherwise tested against SQL."""

from itertools import count

import pytest
from pytest import approx

from lapcast.jobs import find_jobs
from lapcast.session import MAX_GROUP_ROWS_KEY
from lapcast.sources.schemas import SCHEMAS
from tests.support.sample_data import RACE_TIME, START, payload, slot, write_tables


def make_records(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def make_race_laps(columns: str, *rows: tuple, **defaults) -> list[dict]:
    sectors = dict.fromkeys(["sector1_ms", "sector2_ms", "sector3_ms"], 1)
    laps = make_records(columns, *rows, session_type="R", **sectors, **defaults)
    return [{"lap_id": lap_id, **lap} for lap_id, lap in zip(count(), laps)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a job runner for two seasons at one track. Race 2 and its prior-year session are wet."""
    track = {"series_id": 1, "event_name": "Ring", "forecast_time": RACE_TIME}
    default_settings = {
        "fill_rule": "zero",
        "n_trees": 5,
        "learning_rate": 0.1,
        "test_percent": 20,
    }
    tables = {
        "races": make_records("race_id season", (1, 2024), (2, 2025), **track),
        "sessions": make_records(
            "race_id rainfall", (1, False), (2, True), session_type="R"
        ),
        "laps": make_race_laps(
            "race_id driver lap_ms",
            *[(1, "A", 79_000), (1, "A", 81_000), (1, "B", 85_000)],
            *[(2, "A", 92_000), (2, "B", 91_000), (2, "C", 96_000)],
        ),
        "qualifying": make_records(
            "entry_id race_id driver quali_s",
            *[
                (1, 1, "A", 70.0),
                (2, 2, "A", 80.0),
                (3, 2, "B", 81.0),
                (4, 2, "C", 79.0),
            ],
            (5, 2, "N", None),
        ),
        "driver_attrs": make_records(
            "race_id driver wet_factor season_avg_s",
            *[(2, "A", 1.0, 1.0), (2, "B", 0.5, 2.0), (2, "C", None, 3.0)],
        ),
        "team_points": make_records(
            "race_id team points",
            (1, "Ash", 0),
            (2, "Ash", 40),
            (2, "Elm", 10),
            (2, "Oak", -4),
        ),
        "forecasts": make_records(
            "fetch_id race_id fetched_at payload", (1, 2, START, payload(slot(0.75, 9)))
        ),
        "race_results": make_records(
            "race_id driver grid_place finish_place",
            *[(1, "A", 3, 1), (2, "A", 3, None), (2, "B", 3, 4), (2, "C", None, 2)],
        ),
        "model_settings": make_records(
            "race_id feature_names",
            (1, ["quali_s", "grip", "quali_s"]),
            (2, ["grip"]),
            **default_settings,
        ),
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"), **(dict.fromkeys(SCHEMAS, []) | tables)
    )

    def run_job(job: str, columns: str = "*", where: str = "true") -> list[tuple]:
        result_df = (
            find_jobs()[job](spark, data_dir).where(where).select(columns.split())
        )
        return sorted(map(tuple, result_df.collect()))

    return run_job


def test_wet_adjusted_qualifying(run):
    columns = "entry_id adjusted_s dry_position adjusted_position"
    expected = [
        (1, 70, 1, 1),
        (2, 80, 2, 2),
        (3, 40.5, 3, 1),
        (4, None, 1, 3),
        (5, None, 4, 4),
    ]
    assert run("wet_adjusted_qualifying", columns) == expected


def test_team_scores(run):
    expected = [(1, "Ash", None), (2, "Ash", 1), (2, "Elm", 0.25), (2, "Oak", -0.1)]
    assert run("team_scores", "race_id team team_score") == expected


def test_driver_match_report(run):
    assert run("driver_match_report", where="race_id = 1 OR driver > 'B'") == [
        (1, "A", 1, 2, "matched", False),
        (1, "B", 0, 1, "not_entered", False),
        (2, "C", 1, 1, "matched", True),
        (2, "N", 1, 0, "no_history", False),
    ]


def test_feature_gaps(run):
    assert run("feature_gaps", where="feature IN ('quali_s', 'wet_factor')") == [
        (2024, "quali_s", 1, 0, 0, 0),
        (2024, "wet_factor", 1, 1, 1, 1),
        (2025, "quali_s", 4, 1, 0.25, 0),
        (2025, "wet_factor", 4, 2, 0.5, 0),
    ]


def test_place_gain_odds(run):
    assert run("place_gain_odds") == [("Ring", 3, 3, 2, 1, approx(1 / 3), -0.5)]


def test_season_feature_correlations(run):
    pair_filter = (
        "season = 2025 AND col_a = 'label_s' AND col_b IN ('season_avg_s', 'temp_c')"
    )
    expected = [("season_avg_s", 3, approx(4 / (2 * 14) ** 0.5)), ("temp_c", 3, None)]
    assert (
        run("season_feature_correlations", "col_b n_pairs r", pair_filter) == expected
    )


def test_wet_performance_factors(run):
    expected = [(1, "A", 1, approx(92 / 80)), (1, "B", 1, approx(91 / 85))]
    assert run("wet_performance_factors") == expected


def test_recency_weighted_history(run):
    expected = [
        (1, 1, 80),
        (2, 2, approx(88)),
        (3, 2, approx(89)),
        (4, 1, 96),
        (5, 0, None),
    ]
    assert (
        run("recency_weighted_history", "entry_id n_sessions weighted_lap_s")
        == expected
    )


@pytest.mark.parametrize("group_rows", [100, 5], ids=["in one task", "in slices"])
def test_stints_and_pit_stops(spark, tmp_path, with_settings, group_rows):
    laps = make_race_laps(
        "lap_number lap_ms pit_lap",
        *[
            (1, 99_000, False),
            (2, 90_000, False),
            (4, 91_000, False),
            (5, 100_000, True),
        ],
        *[
            (6, 104_000, True),
            (7, 70_000, None),
            (8, 95_000, False),
            (9, 101_000, True),
        ],
        race_id=1,
        driver="A",
        track_status="clear",
    )
    data_dir = write_tables(tmp_path, laps=[*laps[::-1], laps[3]])
    with with_settings({MAX_GROUP_ROWS_KEY: group_rows}):
        stints, stops = (
            sorted(row[2:] for row in find_jobs()[job](spark, data_dir).collect())
            for job in ("stint_degradation", "pit_stop_losses")
        )
    assert stints == [(1, 1, 4, 3, 2, 90.5, approx(0.5)), (2, 7, 8, 2, 1, 95, None)]
    assert stops == [(1, 5, 6, 2, 91, 22), (2, 9, 9, 1, 91, None)]
