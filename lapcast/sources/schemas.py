"""Explicit schemas for the input tables. Jobs never infer their input schemas."""

SCHEMAS = {
    # Race calendar, one row per race_id.
    "races": """
        race_id bigint, series_id bigint, season int, round_no int, event_name string,
        lat double, lon double, forecast_time string, last_winner string""",
    # Last year's sessions at the same event, one row per race_id and session_type.
    "sessions": """
        race_id bigint, session_type string, season int, round_no int, event_name string,
        rainfall boolean""",
    # Timing feed for those sessions. Rows with the same lap_id are duplicates.
    "laps": """
        lap_id bigint, race_id bigint, session_type string, driver string, lap_number int,
        lap_ms bigint, sector1_ms bigint, sector2_ms bigint, sector3_ms bigint,
        pit_lap boolean, track_status string, ended_at timestamp, received_at timestamp""",
    # This year's entry lists, one row per entry_id.
    "qualifying": """
        entry_id bigint, race_id bigint, driver string, driver_name string, quali_s double""",
    # Driver codes, one row per driver_name.
    "driver_names": "driver_name string, driver string",
    # Manually maintained estimates, one row per race_id and driver.
    "driver_attrs": """
        race_id bigint, driver string, team string, wet_factor double, season_points int,
        season_avg_s double, clean_air_s double, position_change double""",
    # Team standings, one row per race_id and team.
    "team_points": "race_id bigint, team string, points int",
    # Raw JSON responses from a weather service, one row per fetch_id.
    "forecasts": "fetch_id bigint, race_id bigint, fetched_at timestamp, payload string",
    # Per-race features and tree hyperparameters, one row per race_id.
    "model_settings": """
        race_id bigint, session_type string, feature_names array<string>,
        monotone_signs array<int>, fill_rule string, history_only boolean, test_percent int,
        n_trees int, learning_rate double, max_depth int, random_state int""",
    # Final race results, one row per race_id and driver.
    "race_results": """
        race_id bigint, driver string, team string, grid_place int, finish_place int,
        points int""",
}

# The session_type codes for race and qualifying sessions.
RACE = "R"
QUALIFYING = "Q"
