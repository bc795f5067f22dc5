SELECT race_id, session_type, count(*) AS n_rows, count(DISTINCT lap_id) AS n_laps,
       count(DISTINCT lap_id) FILTER (driver IS NULL) AS n_no_driver,
       count(DISTINCT lap_id) FILTER (lap_ms IS NULL) AS n_no_lap_time,
       count(DISTINCT lap_id) FILTER (sectors_ms IS NULL) AS n_no_sector,
       count(DISTINCT lap_id) FILTER (driver IS NOT NULL AND lap_ms + sectors_ms IS NOT NULL)
           AS n_complete,
       count(DISTINCT lap_id)
           FILTER (lap_ms <= 0 OR sector1_ms <= 0 OR sector2_ms <= 0 OR sector3_ms <= 0)
           AS n_not_positive,
       count(DISTINCT lap_id) FILTER (abs(lap_ms - sectors_ms) > 1) AS n_sum_mismatch
FROM (SELECT *, sector1_ms + sector2_ms + sector3_ms AS sectors_ms FROM laps)
GROUP BY ALL
