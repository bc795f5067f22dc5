-- The feed's rows that have a driver and all four durations.
SELECT *
FROM laps
WHERE driver IS NOT NULL AND lap_ms IS NOT NULL
  AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL
