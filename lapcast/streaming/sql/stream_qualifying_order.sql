WITH best AS (
    SELECT race_id, driver, first(lap_id ORDER BY lap_ms, lap_id) AS best_lap_id, min(lap_ms) AS ms
    FROM laps
    WHERE session_type = 'Q' AND driver IS NOT NULL AND lap_ms > 0
    GROUP BY race_id, driver
)
SELECT race_id, driver, best_lap_id, ms / 1000 AS quali_s,
       (row_number() OVER (PARTITION BY race_id ORDER BY ms, best_lap_id))::INT AS position,
       ms - min(ms) OVER (PARTITION BY race_id) AS gap_ms
FROM best
