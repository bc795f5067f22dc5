SELECT race_id, session_type, season, count(lap_id) AS n_laps,
       count(DISTINCT driver) AS n_drivers, count(lap_ms) AS n_timed,
       coalesce(sum(lap_ms), 0)::BIGINT AS total_lap_ms
FROM sessions
LEFT JOIN (SELECT DISTINCT * FROM laps) USING (race_id, session_type)
GROUP BY ALL
