SELECT lap_id, race_id, session_type, driver, lap_ms / 1000 AS lap_s
FROM laps
JOIN sessions USING (race_id, session_type)
WHERE lap_ms IS NOT NULL AND season = 2024
  AND (session_type = 'R' AND round_no IN (3, 8, 24)
       OR session_type = 'Q' AND round_no = 7
       OR session_type = 'R' AND event_name IN ('Velmorra Ring', 'Oskmorra Park'))
