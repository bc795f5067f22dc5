SELECT entry_id, lap_id, race_id, driver, quali_s, lap_ms / 1000 AS lap_s
FROM resolve_entrants
JOIN laps USING (race_id, driver)
WHERE quali_s IS NOT NULL AND session_type = 'R' AND lap_ms IS NOT NULL
