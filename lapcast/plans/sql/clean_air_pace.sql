WITH gaps AS (
    SELECT *, epoch_us(ended_at) - lag(epoch_us(ended_at))
              OVER (PARTITION BY race_id ORDER BY ended_at, lap_id) AS gap_us
    FROM (SELECT DISTINCT * FROM laps WHERE session_type = 'R' AND ended_at IS NOT NULL)
)
SELECT race_id, driver, count(*) AS n_laps, avg(lap_ms) / 1000 AS clean_air_s
FROM gaps
WHERE (gap_us IS NULL OR gap_us >= 2000000) AND NOT pit_lap AND track_status = 'clear'
  AND lap_id IN (SELECT lap_id FROM _complete_laps)
GROUP BY race_id, driver
