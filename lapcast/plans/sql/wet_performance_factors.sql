WITH ratios AS (
    SELECT series_id, driver,
           avg(lap_ms) FILTER (rainfall) / nullif(avg(lap_ms) FILTER (NOT rainfall), 0) AS ratio
    FROM _complete_laps
    JOIN sessions USING (race_id, session_type)
    JOIN races r USING (race_id)
    WHERE session_type = 'R'
    GROUP BY series_id, r.event_name, driver
)
SELECT series_id, driver, count(*) AS n_tracks, avg(ratio) AS wet_factor
FROM ratios
WHERE ratio IS NOT NULL
GROUP BY series_id, driver
