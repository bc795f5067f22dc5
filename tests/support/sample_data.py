"""Small synthetic versions of all input tables, covering every edge case the jobs must handle."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapcast.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")
RACE_TIME = "2025-06-01 15:00:00"
START = datetime(2024, 3, 30, 13, 57, tzinfo=timezone.utc)

OPEN_RACE = 1
WET_RACE = 2
WET_RACE_WITHOUT_FACTORS = 3
RACE_OF_ONE = 9
RACE_OF_TWO = 10
RACE_WITHOUT_LAPS = 11
RACE_WITHOUT_ENTRIES = 12
UNKNOWN_RACE = 99
FIELD_SIZES = {
    OPEN_RACE: 40,
    **dict.fromkeys(range(2, 9), 11),
    9: 1,
    10: 2,
    11: 6,
    12: 5,
    99: 6,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}
_BAD_DURATIONS = [None, None, 0, 4_000_000]
_TEAMS = ["Ash", "Birch, Ltd", 'Cedar "B"', "Écurie", None]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[dtype]) for n, dtype in columns])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a part file to a table directory, so readers never see a partial write."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(name, rows), data_dir / "arriving")
    (data_dir / "arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def payload(*slots) -> str:
    """Build a JSON weather response containing the given forecast slots."""
    return json.dumps({"cod": "200", "list": list(slots)})


def slot(pop, temp, time=RACE_TIME) -> dict:
    """Build one forecast slot for a weather response's ``list`` field."""
    return {"dt_txt": time, "pop": pop, "main": {"temp": temp, "humidity": 50}}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all ten input tables. Each call returns a fresh copy of the same rows."""
    rng = random.Random(7)
    tables = {name: [] for name in SCHEMAS}
    lap_ids, entry_ids = count(1), count(1)
    for race_id, n_drivers in FIELD_SIZES.items():
        driver_paces = {
            f"D{n:02}": 80 + race_id % 7 + n / 10 + rng.random()
            for n in range(n_drivers)
        }
        if race_id != UNKNOWN_RACE:
            tables["races"].append(_make_race(race_id))
            tables["sessions"] += _make_sessions(tables["races"][-1])
        if race_id != RACE_WITHOUT_LAPS:
            tables["laps"] += _make_laps(rng, race_id, driver_paces, lap_ids)
        if race_id != RACE_WITHOUT_ENTRIES:
            tables["qualifying"] += _entries(rng, race_id, driver_paces, entry_ids)
        tables["driver_attrs"] += _make_attributes(rng, race_id, driver_paces)
        tables["team_points"] += _make_team_points(rng, race_id)
        tables["race_results"] += _make_results(rng, race_id, driver_paces)
    names = [{"driver_name": f"Náme {n}", "driver": f"D{n:02}"} for n in range(9)]
    return dict(
        tables,
        driver_names=names,
        forecasts=_make_forecasts(),
        model_settings=_make_settings(),
    )


def _make_race(race_id: int) -> dict:
    return {
        "race_id": race_id,
        "series_id": 1 if race_id <= 9 else 2,
        "season": 2025 - (race_id - 1) // 3 % 3,
        "round_no": (3, 7, 8)[race_id % 3] if race_id != 6 else 8,
        "event_name": ("Velmorra Ring", "Oskmorra Park", "oskmorra park")[race_id % 3],
        "lat": 1.0,
        "lon": 2.0,
        "forecast_time": None if race_id == 8 else RACE_TIME,
        "last_winner": (None, "D01", "d01")[race_id % 3],
    }


def _make_sessions(race: dict) -> list[dict]:
    race_id = race["race_id"]
    return [
        {
            **race,
            "session_type": session_type,
            "season": race["season"] - 1,
            "round_no": None if race_id == 5 else race["round_no"],
            "rainfall": None if race_id == 6 else race_id in (2, 4),
        }
        for session_type in (("R", "P") if race_id == 7 else ("R", "Q", ""))
    ]


def _make_laps(
    rng: random.Random, race_id: int, driver_paces: dict, lap_ids
) -> list[dict]:
    drivers = (
        {**driver_paces, "": 85.0, None: 86.0, "GONE": 87.0}
        if len(driver_paces) > 2
        else driver_paces
    )
    session_laps = [*(("R", n) for n in range(1, 7)), ("Q", 1), ("Q", 2), ("", 1)]
    laps = []
    for driver, pace in drivers.items():
        for session_type, lap_number in session_laps:
            sectors = [round(pace * 333) + rng.randrange(900) for _ in range(3)]
            ended_at = START + timedelta(
                seconds=lap_number * 90 + rng.randrange(120) / 2
            )
            delay = rng.choice(
                [1, 2, 3, 4, 300, 301, 86_400, 86_401 if race_id % 2 else 5]
            )
            lap = {
                "lap_id": next(lap_ids),
                "race_id": race_id,
                "session_type": session_type,
                "driver": driver,
                "lap_number": lap_number,
                "lap_ms": sum(sectors) + rng.choice([0, 0, 0, 1, -2]),
                **{f"sector{n}_ms": ms for n, ms in enumerate(sectors, 1)},
                "pit_lap": rng.choice([False] * 6 + [True, None]),
                "track_status": rng.choice(["clear"] * 6 + ["Clear", "caution", None]),
                "ended_at": ended_at,
                "received_at": ended_at + timedelta(seconds=delay),
            }
            if race_id == 7 or (race_id, driver) == (5, "D03"):
                lap["received_at"] += timedelta(days=20)
            if rng.random() < 0.2:
                column = rng.choice(["lap_ms", "sector1_ms", "sector3_ms", "ended_at"])
                lap[column] = (
                    None if column == "ended_at" else rng.choice(_BAD_DURATIONS)
                )
            laps += [dict(lap) for _ in range(rng.choice([1] * 12 + [2, 3]))]
    rng.shuffle(laps)
    return laps


def _entries(
    rng: random.Random, race_id: int, driver_paces: dict, entry_ids
) -> list[dict]:
    entries = [
        {"driver": driver, "quali_s": round(pace - 4 + rng.random() / 2, 1)}
        for driver, pace in driver_paces.items()
    ]
    if len(driver_paces) > 6:
        entries[2] = {"driver_name": "Náme 2", "quali_s": entries[2]["quali_s"]}
        entries[3]["driver_name"] = "Náme 4"
        entries[5]["quali_s"] = rng.choice([None, NAN, INF, 0.0, 800.0])
        entries += [
            dict(entries[0]),
            {"driver": "D01", "quali_s": 79.5},
            {"driver": rng.choice(["NEW", "d01", " D01", ""]), "quali_s": 78.0},
            {"driver_name": "Na\u0301me 2", "quali_s": 79.0},
            {},
        ]
    return [
        {"entry_id": next(entry_ids), "race_id": race_id, **entry} for entry in entries
    ]


def _make_attributes(
    rng: random.Random, race_id: int, driver_paces: dict
) -> list[dict]:
    def inject_missing(value: float):
        return rng.choice([value] * 8 + [None, NAN, -INF])

    return [
        {
            "race_id": race_id,
            "driver": driver,
            "team": rng.choice([*_TEAMS, "ASH"]),
            "wet_factor": (
                NAN
                if race_id == WET_RACE_WITHOUT_FACTORS
                else inject_missing(1 - pace % 1 / 20)
            ),
            "season_points": rng.choice([None, 0, 0, 10, 25, 43]),
            "season_avg_s": inject_missing(round(pace + rng.random(), 1)),
            "clean_air_s": (
                None if race_id == 4 else inject_missing(round(pace + rng.random(), 3))
            ),
            "position_change": inject_missing(rng.randrange(-20, 20) / 10),
        }
        for driver, pace in driver_paces.items()
        if driver != "D07" and race_id != 6
    ]


def _make_team_points(rng: random.Random, race_id: int) -> list[dict]:
    choices = {4: [0], 5: [-3, -1], 6: []}.get(race_id, [-2, 0, 17, 36, 36])
    teams = [*filter(None, _TEAMS), "Absent"] if choices else []
    return [
        {"race_id": race_id, "team": team, "points": rng.choice(choices)}
        for team in teams
    ]


def _make_results(rng: random.Random, race_id: int, driver_paces: dict) -> list[dict]:
    drivers = [*driver_paces, "GONE", ""] if len(driver_paces) > 2 else driver_paces
    return [
        {
            "race_id": race_id,
            "driver": driver,
            "team": rng.choice(_TEAMS),
            "grid_place": rng.choice([place] * 9 + [None]),
            "finish_place": None if driver == "D06" else rng.randint(1, place + 2),
            "points": 0 if race_id == 9 else rng.choice([None, 0, 0, 4, 10]),
        }
        for place, driver in enumerate(drivers, 1)
    ]


def _make_forecasts() -> list[dict]:
    # The malformed payloads are synthetic test data.
    fetches = [
        (
            1,
            2,
            payload(slot(0.9, 1, "2025-06-01 12:00:00"), slot(0.74, 21.5), slot(1, 2)),
        ),
        (1, 1, payload(slot(0.8, 15))),
        (1, 0, payload(slot(0, 16))),
        (2, 1, payload(slot(0.1, 25.0))),
        (2, 1, payload(slot(0.75, 12.25))),
        (2, 0, "<html>Bad gateway</html>"),
        (3, 0, payload(slot(1, -3), 7, None)),
        (4, 0, payload(slot(0.9, 11))),
        (4, 1, payload(slot(0.9, 11))[:-9]),
        (5, 0, payload({"pop": 0.2}, slot(0.9, 11))),
        (6, 0, payload(slot("0.9", 11), slot(0.9, 11))),
        (7, 0, payload(slot(0.9, 11)) + " trailing"),
        (8, 0, payload(slot(0.9, 11, None))),
        (9, 0, None),
        (10, 0, '{"cod": 401, "message": "refused"}'),
        (11, 0, payload()),
        (UNKNOWN_RACE, 0, payload(slot(0.9, 11))),
    ]
    return [
        {
            "fetch_id": n,
            "race_id": race_id,
            "fetched_at": START + timedelta(day),
            "payload": text,
        }
        for n, (race_id, day, text) in enumerate(fetches, 1)
    ]


def _make_settings() -> list[dict]:
    defaults = {
        "session_type": "R",
        "feature_names": ["quali_s", "team_score", "rain_prob"],
        "fill_rule": "median",
        "history_only": False,
        "test_percent": 20,
        "n_trees": 12,
        "learning_rate": 0.3,
        "random_state": 5,
    }
    dirty_features = [
        "tyre_age",
        "clean_air_s",
        None,
        "Quali_s",
        "wet_quali_s",
        "clean_air_s",
    ]
    overrides_by_race = {
        1: {
            "feature_names": dirty_features,
            "monotone_signs": [0, -1, 0, 0, 1, 1],
            "max_depth": 4,
        },
        2: {
            "feature_names": ["won_last_year", "wet_quali_sq", "season_points"],
            "fill_rule": "zero",
        },
        3: {
            "session_type": "Q",
            "history_only": True,
            "max_depth": 1,
            "learning_rate": 1.0,
        },
        4: {"feature_names": ["temp_c", "clean_air_s"], "test_percent": 50},
        5: {"fill_rule": "mean"},
        6: {"monotone_signs": [1, 0]},
        7: {"n_trees": 0},
        8: {"feature_names": []},
        RACE_OF_ONE: {},
        RACE_WITHOUT_LAPS: {},
        RACE_WITHOUT_ENTRIES: {},
        UNKNOWN_RACE: {"feature_names": ["sector2_s"], "n_trees": 30, "max_depth": 40},
        101: {"learning_rate": NAN},
        102: {"max_depth": 0},
        103: {"test_percent": 100},
        104: {"monotone_signs": [1, None, 0]},
    }
    return [
        {"race_id": race_id, **defaults, **overrides}
        for race_id, overrides in overrides_by_race.items()
    ]
