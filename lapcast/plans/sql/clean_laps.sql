SELECT lap_id, race_id, session_type, driver, lap_number, lap_ms / 1000 AS lap_s,
       sector1_ms / 1000 AS sector1_s, sector2_ms / 1000 AS sector2_s,
       sector3_ms / 1000 AS sector3_s
FROM _complete_laps
