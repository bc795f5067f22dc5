SELECT race_id, session_type, driver, count(*) AS n_laps, avg(lap_ms) / 1000 AS mean_lap_s,
       avg(sector1_ms) / 1000 AS sector1_s, avg(sector2_ms) / 1000 AS sector2_s,
       avg(sector3_ms) / 1000 AS sector3_s,
       avg(sector1_ms + sector2_ms + sector3_ms) / 1000 AS sector_total_s
FROM _complete_laps
GROUP BY ALL
